import random
from pathlib import Path

from pyspark.sql.functions import explode, split, xxhash64

from tests.compare import assert_rows_equal
from tests.llm.corpus import brute_force_components
from tickloom.llm.buckets import Similarity, find_shared_buckets, find_verified_links
from tickloom.llm.forest import find_roots, union_find
from tickloom.llm.workspace import workspace

# Two texts of ten distinct tokens match if they share at least nine.
NINE_SHARED_WORDS_SIMILARITY = Similarity(
    lambda pairs: pairs.filter(
        "size(array_intersect(split(text_a, ' '), split(text_b, ' '))) >= 9"
    ),
    lambda texts: texts.withColumn("token", explode(split("text", " "))).withColumn(
        "element", xxhash64("token")
    ),
    max_difference=0.1,
)


def test_hot_bucket_yields_one_link_per_member_and_finds_non_leader_matches(spark):
    rows = [(i, f"a b c d e f g h i own{i}") for i in range(1000)]
    rows += [
        (1000, "a b c d e f g h other own999"),
        (1001, "k l m n o p q r s t"),
        (1002, "k l m n o p q r s u"),
    ]
    texts = spark.createDataFrame(
        rows + [(1003, "0 1 2 3 4 5 6 7 8 9")], "id long, text string"
    )
    with workspace(spark) as ws:
        members = find_shared_buckets(
            ws, texts.selectExpr("id", "1 as copies", "array(7) as buckets")
        )
        links = find_verified_links(ws, members, texts, NINE_SHARED_WORDS_SIMILARITY)
        assert_rows_equal(
            links, [(i, 0) for i in range(1, 1000)] + [(999, 1000), (1001, 1002)]
        )


def test_leader_is_chosen_by_bucket_count_then_copy_count(spark):
    rows = [(1, 1, [7, 8]), (2, 3, [7, 8]), (3, 9, [7, 9])]
    with workspace(spark) as ws:
        members = find_shared_buckets(
            ws, spark.createDataFrame(rows, "id long, copies long, buckets array<long>")
        )
        assert_rows_equal(
            members.select("bucket", "leader").distinct(), [(7, 2), (8, 2)]
        )


def test_union_find_matches_brute_force(spark):
    rng = random.Random(0)
    chain = rng.sample(range(80), 80)
    links = [
        *zip(chain, chain[1:]),
        *(tuple(rng.sample(range(80, 200), 2)) for _ in range(70)),
    ]
    labels = brute_force_components(
        200, lambda a, b: (a, b) in links or (b, a) in links
    )
    with workspace(spark) as ws:
        roots = union_find(ws, spark.createDataFrame(links, "a long, b long"))
        assert_rows_equal(
            roots, [(node, root) for node, root in enumerate(labels) if node != root]
        )


def test_find_roots_returns_root_and_depth_for_long_chain(spark):
    with workspace(spark) as ws:
        roots = find_roots(
            ws, spark.range(1, 60).selectExpr("id as node", "id - 1 as parent")
        )
        assert_rows_equal(roots, [(node, 0, node) for node in range(1, 60)])


def test_workspace_deletes_files_and_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with workspace(spark) as ws:
        data_file = Path(ws.store(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.parent.parent.exists() and spark.conf.getAll == original_conf
