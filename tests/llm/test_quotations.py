import random
import textwrap

from tests.compare import assert_rows_equal, collect_dicts
from tests.llm.corpus import make_df, prose
from tickloom.llm.quotations import format_chats, link_replies
from tickloom.session import session_settings


def messages(spark, rows):
    return make_df(spark, rows, "conv_id long, turn long, role string, text string")


def collect_thread_structure(threads_df) -> list[tuple]:
    """Return sorted (text, parent text, depth, position) tuples, one per message."""
    rows = collect_dicts(threads_df)
    text_by_id = {row["message_id"]: row["text"] for row in rows}
    return sorted(
        (
            row["text"],
            text_by_id.get(row["parent_id"], "-"),
            row["depth"],
            row["position"],
        )
        for row in rows
    )


def test_links_and_formats_example_thread(spark):
    # Synthetic emails.
    rows = [
        (1, 0, "user", "Is the lift broken? It was fine\non Monday."),
        (1, 1, "user", "Who took my mug?"),
        (
            1,
            2,
            "assistant",
            "On Monday, Kim wrote:\n\n> IT WAS fine on\r\n> Monday.\n\nA fitter is coming.",
        ),
        (
            1,
            3,
            "user",
            "Thanks!\n> A fitter is coming.\n> Kim wrote:\n>> Is the lift broken? It was fine on Monday.",
        ),
        (
            1,
            4,
            None,
            "> a mail that was lost\n> > Is the lift broken?\nTry this:\n```\n>>> Who took my mug?\n```",
        ),
        (2, 5, "user", "> Who took my mug?\nWrong list."),
    ]
    threads_df = link_replies(messages(spark, rows))
    question = "Is the lift broken? It was fine\non Monday."
    code_reply = "Try this:\n```\n>>> Who took my mug?\n```"
    assert collect_thread_structure(threads_df) == [
        ("A fitter is coming.", question, 1, 1),
        (question, "-", 0, 0),
        ("Thanks!", "A fitter is coming.", 2, 3),
        (code_reply, question, 1, 2),
        ("Who took my mug?", "-", 0, 0),
        ("Wrong list.", "-", 0, 0),
    ]
    chats_df = format_chats(threads_df, part_messages=2)
    assert_rows_equal(
        chats_df.select("conv_id", "part", "turns"),
        [(1, 0, [0, 2]), (1, 1, [4, 3]), (1, 0, [1]), (2, 0, [5])],
    )
    expected_chat = f"<|im_start|>unknown\n{code_reply}<|im_end|>\n<|im_start|>user\nThanks!<|im_end|>\n"
    assert_rows_equal(chats_df.filter("part = 1").select("chat"), [(expected_chat,)])


def test_duplicate_passage_is_disambiguated_by_quote_context(spark):
    # Synthetic emails as (text, expected parent turn) pairs.
    emails = [
        ("Is it open?", None),
        ("Yes.\n> Is it open?", 0),
        ("Is it free? I have no cash.\n> Yes.\n>> Is it open?", 1),
        ("Yes.\n> Is it free? I have no cash.\n>> Yes.", 2),
        ("Is it far?\n> Yes.\n>> Is it free? I have no cash.", 3),
        ("Yes.\n> Is it far?", 4),
        ("No.\n> Is it free? I have no cash.", 2),
        ("Good to know.\n> Yes.\n>> Is it free?", 3),
        ("Until when?\n> Yes.\n>> Is it open?", 1),
        ("Yes.\n> Yes.", 5),
        ("Take the bus from the station.\n\nOr walk.", None),
        ("Take the bus from the station.", None),
        ("I will walk.\n> Take the bus from the station.\n>\n> Or walk.", 10),
    ]
    rows = collect_dicts(
        link_replies(
            messages(
                spark,
                [(1, turn, "user", text) for turn, (text, _) in enumerate(emails)],
            )
        )
    )
    turn_by_id = {row["message_id"]: row["turn"] for row in rows}
    parent_turns = {row["turn"]: turn_by_id.get(row["parent_id"]) for row in rows}
    assert parent_turns == {turn: parent for turn, (_, parent) in enumerate(emails)}


def test_long_chat_of_identical_messages_preserves_order_across_blocks(spark):
    # Synthetic chat.
    rows = [(1, turn, "user", "Continue.\n> Continue.") for turn in range(40)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        threads_df = link_replies(messages(spark, rows))
    assert_rows_equal(
        threads_df.select("turn", "depth", "position"),
        [(turn, turn, turn) for turn in range(40)],
    )


def test_reconstructs_random_reply_tree_from_rewrapped_quotes(spark):
    rng = random.Random(0)
    texts = [prose(seed, 25) for seed in range(120)]
    emails = [texts[0]]
    parent_texts = ["-"]
    depths = [0]
    for turn in range(1, len(texts)):
        parent = rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        body, *nested_quotes = emails[parent].split("\n")
        quoted = "\n".join(
            f"> {line}"
            for line in textwrap.wrap(body, rng.randint(30, 70)) + nested_quotes
        )
        emails.append(f"{texts[turn]}\n{quoted}")
        parent_texts.append(texts[parent])
        depths.append(depths[parent] + 1)
    order = sorted(range(len(texts)), key=lambda turn: (depths[turn], turn))
    threads_df = link_replies(
        messages(spark, [(1, turn, "user", email) for turn, email in enumerate(emails)])
    )
    assert collect_thread_structure(threads_df) == sorted(
        zip(texts, parent_texts, depths, map(order.index, range(len(texts))))
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 30_000)
    rows = [(None, 0, "user", "Hello there")] * 2 + [
        (None, None, None, "> hello, there\nUndated")
    ]
    rows += [(1, 0, "user", None)]
    rows += [
        (2, 0, "user", "> From the future\nEarly"),
        (2, 1, "user", "From the future"),
        (2, 1, "user", "Tie"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (3, 1, "user", f"{'>' * 20_000} {long_text[-200:]}\nDeep"),
    ]
    expected = [("Undated", "Hello there", 1, 1), ("Deep", long_text, 1, 1)]
    expected += [
        (text, "-", 0, 0)
        for text in ("Hello there", "", "Early", "From the future", "Tie", long_text)
    ]
    assert collect_thread_structure(link_replies(messages(spark, rows))) == sorted(
        expected
    )


def test_handles_empty_input(spark):
    assert format_chats(link_replies(messages(spark, []))).isEmpty()
