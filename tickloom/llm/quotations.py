"""Reconstruct conversation threads from messages that quote one another, as in mailing lists and forums.

A line's quote level is its number of leading ``>``. Quoted passages and their sentences are normalised and hashed, so
line re-wrapping does not affect matching, and then joined to their source message. This determines each reply's parent
and each thread's order. Only built-in Spark expressions are used, and no task has to hold a whole thread.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from tickloom.llm.columns import WHITE_SPACE, with_columns_evaluated_once, text_or_empty
from tickloom.llm.forest import find_roots
from tickloom.llm.workspace import Workspace, workspace
from tickloom.sources.folders import checkpoint_to_shared_folder

# Matches the attribution line that a mail client inserts before a quote, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?i)(?:\bwrote|\bwrites|\bsaid|a écrit|\bschrieb.{0,200}|escribió) ?:\s*$"
)
_SENTENCE_END_PATTERN = r"[.!?]\s"


def link_replies(messages: DataFrame) -> DataFrame:
    """Link messages (``conv_id``, ``turn``, ``role``, ``text``) into threads and strip their quoted text.

    ``conv_id`` identifies the list or forum within which messages may quote each other, and ``turn`` is the posting
    order. A message's parent is the earlier message it quotes the most, at the shallowest quote level with a known
    source. Ties go to the candidate whose own quotes best match the deeper levels, and then to the later one. For a
    passage written several times, the candidates are its first source, its latest earlier source, and the latest source
    that wrote it in reply to the text quoted one level deeper. A message with no matching quotes starts a new thread.
    Lines in fenced code blocks are never treated as quotes.

    Adds ``message_id``, ``parent_id``, ``thread_id`` (the id of the root message), ``depth`` and ``position``, a
    zero-based index within the thread ordered by depth and then by turn, so that every reply follows its parent.

    Duplicate rows are dropped. Distinct messages with the same turn are ordered by a hash, and null turns sort last.
    A null text is treated as empty, a null role stays null, and rows with a null ``conv_id`` form their own group.
    """
    digest = xxhash64(to_json(struct("conv_id", "turn", "role", "text")))
    key = struct("conv_id", isnull("turn").alias("undated"), "turn", digest.alias("id"))
    unique_messages = messages.select(
        key.alias("node"), "role", text_or_empty().alias("text")
    ).dropDuplicates(["node"])
    with workspace(messages.sparkSession) as ws:
        parsed = ws.store(_parse_messages(unique_messages))
        parents = ws.store(_resolve_parents(ws, parsed))
        joined = parsed.join(parents, "node", "left").join(
            find_roots(ws, parents), "node", "left"
        )
        threaded_messages = joined.selectExpr(
            *("node", "role", "text", "parent.id as parent_id"),
            "coalesce(root, node) as root",
            "coalesce(depth, 0) as depth",
        )
        return checkpoint_to_shared_folder(
            _with_thread_position(ws, threaded_messages).selectExpr(
                *(
                    "node.conv_id",
                    "node.turn",
                    "role",
                    "text",
                    "node.id as message_id",
                    "parent_id",
                ),
                *("root.id as thread_id", "depth", "position"),
            )
        )


def format_chats(threads: DataFrame, part_messages: int = 256) -> DataFrame:
    """Format ``link_replies`` output as ChatML, returning ``conv_id``, ``thread_id``, ``part``, ``turns`` and ``chat``.

    Threads longer than ``part_messages`` are split into multiple parts. A null role is written as ``unknown``.
    """
    role = coalesce("role", lit("unknown"))
    message = concat(lit("<|im_start|>"), role, lit("\n"), "text", lit("<|im_end|>\n"))
    return (
        threads.groupBy(
            "conv_id", "thread_id", floor(col("position") / part_messages).alias("part")
        )
        .agg(
            sort_array(
                collect_list(struct("position", "turn", message.alias("text")))
            ).alias("messages")
        )
        .selectExpr(
            "conv_id",
            "thread_id",
            "part",
            "messages.turn as turns",
            "array_join(messages.text, '') as chat",
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted ``text`` and the ``level``, ``hash`` and ``chars`` of all its passages."""
    lines = _explode_lines(messages)
    passages = lines.groupBy("node", "role", "passage", "level").agg(
        _concat_ordered_lines("line_no", "body").alias("text")
    )
    units = array_distinct(
        transform(
            array_prepend(split("text", _SENTENCE_END_PATTERN), col("text")),
            _normalise_passage,
        )
    )
    hashed_units = transform(
        array_remove(units, ""),
        lambda unit: struct(
            "level", xxhash64(unit).alias("hash"), length(unit).alias("chars")
        ),
    )
    passages = passages.withColumns(
        {"units": hashed_units, "own": when(col("level") == 0, col("text"))}
    )
    return passages.groupBy("node", "role").agg(
        btrim(_concat_ordered_lines("passage", "own"), lit("\n")).alias("text"),
        array_distinct(flatten(collect_list("units"))).alias("units"),
    )


def _explode_lines(messages: DataFrame) -> DataFrame:
    """Return one row per line with its quote ``level`` and ``body``. A level change or blank line ends a ``passage``."""
    line_window = Window.partitionBy("node").orderBy("line_no")
    lines = messages.select(
        "node", "role", posexplode(split("text", "\r?\n")).alias("line_no", "line")
    )
    lines = with_columns_evaluated_once(
        lines, marks=regexp_extract("line", r"^[ \t>]*>", 0)
    )
    in_code_block = count_if(col("line").rlike("^```[^`]*$")).over(line_window) % 2 == 1
    lines = lines.withColumn("marks", when(in_code_block, "").otherwise(col("marks")))
    lines = with_columns_evaluated_once(
        lines,
        level=regexp_count("marks", lit(">")),
        body=substr("line", length("marks") + 1),
    )
    level = col("level")
    is_blank = btrim("body", lit(WHITE_SPACE)) == ""

    def precedes_deeper_quote(offset: int) -> Column:
        return lead(level, offset, 0).over(line_window) > level

    is_attribution = col("body").rlike(_ATTRIBUTION_PATTERN) & (
        precedes_deeper_quote(1)
        | lead(is_blank, 1, False).over(line_window) & precedes_deeper_quote(2)
    )
    lines = lines.withColumns(
        {
            "introduces": is_attribution,
            "opens": is_blank | (level != lag(level).over(line_window)),
        }
    )
    return lines.withColumn("passage", count_if("opens").over(line_window)).filter(
        "not introduces"
    )


def _resolve_parents(ws: Workspace, parsed: DataFrame) -> DataFrame:
    """Select each reply's parent, scoring candidates on all matching quoted text, even if others also wrote it."""
    units = parsed.select("node", inline("units"))
    quoted_units = (
        _find_parent_candidates(ws, units).join(units, "node").filter("level >= top")
    )
    return (
        quoted_units.withColumn("level", col("level") - col("top"))
        .join(
            units.selectExpr("node as parent", "level", "hash"),
            ["parent", "level", "hash"],
            "semi",
        )
        .groupBy("node", "parent")
        .agg(
            expr("sum(if(level = 0, chars, 0)) as written"),
            F.sum("chars").alias("shared"),
        )
        .groupBy("node")
        .agg(F.max(struct("written", "shared", "parent"))["parent"].alias("parent"))
    )


def _find_parent_candidates(ws: Workspace, units: DataFrame) -> DataFrame:
    """Return each candidate ``parent`` of a ``node`` at ``top``, the shallowest quote level with a known source."""
    units = units.withColumn("passage", struct("node.conv_id", "hash"))
    first_sources = (
        units.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("node").alias("parent"), count("*").alias("n"))
    )
    occurrences = ws.store(units.join(ws.store(first_sources), "passage"))
    ambiguous = occurrences.filter("n > 1").select("node", "level", "passage")
    reply_context = units.filter("level > 0").selectExpr(
        "node", "level - 1 as level", "hash as answers"
    )
    lookups = ambiguous.join(reply_context, ["node", "level"]).unionByName(
        ambiguous, allowMissingColumns=True
    )
    latest_sources = _find_latest_source_messages(
        ws, lookups.select(struct("passage", "answers").alias("key"), "node", "level")
    )
    candidates = (
        occurrences.select(*latest_sources.columns)
        .union(latest_sources)
        .filter("level > 0 and parent < node")
        .distinct()
    )
    min_level = F.min("level").over(Window.partitionBy("node"))
    return candidates.withColumn("top", min_level).filter("level = top").drop("level")


def _find_latest_source_messages(ws: Workspace, occurrences: DataFrame) -> DataFrame:
    """Return each occurrence's ``node``, ``level`` and ``parent``, the latest earlier node with its ``key`` at level 0.

    Occurrences are range-partitioned, and only the last source per key in each partition is carried forward.
    """
    partitioned = ws.store(occurrences).repartitionByRange("key", "node")
    blocks = ws.store(partitioned.withColumn("block", spark_partition_id()))
    latest_source = F.max(expr("if(level = 0, node, null)"))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    carried_source = (
        F.max("last")
        .over(preceding_rows.partitionBy("key").orderBy("block"))
        .alias("carried")
    )
    carried_by_block = (
        blocks.groupBy("key", "block")
        .agg(latest_source.alias("last"))
        .select("key", "block", carried_source)
    )
    # Sort quotes first so that a message that both writes and quotes a passage is not matched to itself.
    source_in_block = latest_source.over(
        preceding_rows.partitionBy("key", "block").orderBy("node", desc("level"))
    )
    return blocks.join(carried_by_block, ["key", "block"]).select(
        "node", "level", nvl(source_in_block, "carried").alias("parent")
    )


def _with_thread_position(ws: Workspace, messages: DataFrame) -> DataFrame:
    """Add ``position``. Threads are range-partitioned, so only their per-partition row counts go to a single task."""
    partitioned = ws.store(messages).repartitionByRange("root", "depth", "node")
    blocks = ws.store(partitioned.withColumn("block", spark_partition_id()))
    preceding_count = F.sum("count").over(
        Window.partitionBy("root").orderBy("block")
    ) - col("count")
    offsets = (
        blocks.groupBy("root", "block").count().withColumn("earlier", preceding_count)
    )
    rank = row_number().over(
        Window.partitionBy("root", "block").orderBy("depth", "node")
    )
    return blocks.join(offsets, ["root", "block"]).withColumn(
        "position", col("earlier") + rank - 1
    )


def _concat_ordered_lines(order_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], "\n"
    )


def _normalise_passage(passage: Column) -> Column:
    return trim(regexp_replace(lower(passage), r"[^\p{L}\p{M}\p{N}]+", " "))
