"""Tests for chat templating and conversation trees. All chat turns are synthetic."""

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, sha256, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from wakeline.llm import chat, queries

TEMPLATE = chat.ChatTemplate()
CONTROL_TOKENS = (*TEMPLATE.markers, *TEMPLATE.reserved)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def conversations_to_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ][::-1]


@given(st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<>/s[|\n"])).map("".join))
def test_escape_leaves_no_control_tokens_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert TEMPLATE.unescape(escaped) == text


def test_shared_turns_are_emitted_once_with_positions_and_ancestor_intervals(
    spark, vocabulary, session_setting
):
    session_setting("spark.sql.shuffle.partitions", 1)
    question = ("user", "well")
    yes = ("bot", "yes")
    no = ("bot", "no")
    conversations = {
        1: [question, yes, question],
        2: [question, no, question],
        3: [question],
        4: [question],
    }
    template = chat.ChatTemplate(trained_role="bot")
    (tree,) = chat.build_trees(
        table(spark, conversations_to_rows(conversations)), vocabulary, template
    ).collect()
    assert [
        (node.start, node.parent, node.weight, list(map(tuple, node.attends)))
        for node in tree.nodes
    ] == [
        (0, -1, 4, [(0, 5)]),
        (5, 0, 1, [(0, 10)]),
        (10, 1, 1, [(0, 15)]),
        (15, 0, 1, [(0, 5), (15, 20)]),
        (20, 3, 1, [(0, 5), (15, 25)]),
    ]
    assert tree.position_ids == [*range(15), *range(5, 15)]
    assert [index for index, in_loss in enumerate(tree.loss_mask) if in_loss] == [8, 18]


def test_conversations_with_shared_prefix_are_split_into_bounded_trees(
    spark, vocabulary
):
    conversations = {
        n: [("system", "Be brief."), ("assistant", generate_text(min(n, 200), 10))]
        for n in range(400)
    }
    trees_df = chat.build_trees(
        table(spark, conversations_to_rows(conversations)),
        vocabulary,
        max_tokens=300,
        max_conversations=20,
    )
    assert trees_df.filter(
        "size(input_ids) > 300 OR size(conversations) > 20"
    ).isEmpty()
    decoded_rows = chat.decode_conversations(trees_df, vocabulary).collect()
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in decoded_rows
    } == conversations


def test_conversations_are_aggregated_once_and_merged_only_on_shared_prefix(
    spark, vocabulary, session_setting
):
    session_setting("spark.sql.shuffle.partitions", 1)
    prompts = {1: "a", 2: "b", 3: "a", 4: "c", 5: "b", 6: "d"}
    conversations = {
        n: [("user", prompt), ("assistant", "same")] for n, prompt in prompts.items()
    }
    trees_df = chat.build_trees(
        table(spark, conversations_to_rows(conversations)), vocabulary
    )
    conv_ids_per_tree = sorted(
        [conv.conv_id for conv in tree.conversations] for tree in trees_df.collect()
    )
    assert conv_ids_per_tree == [[1, 3], [2, 5], [4], [6]]
    final_plan = (
        trees_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("partial_collect_list") == 1


def test_edge_case_conversations_round_trip(spark, vocabulary):
    adversarial_text = "\\".join(CONTROL_TOKENS) + "".join(CONTROL_TOKENS) + "\\"
    conversations = {
        1: [
            ("user", adversarial_text),
            ("assistant", adversarial_text),
            (adversarial_text, "😀"),
            ("assistant", " \n"),
        ],
        2: [("user", generate_text(2, 30_000)), ("assistant", "")],
        None: [("assistant", "nameless")],
    }
    edge_case_rows = [
        (3, None, "user", "last"),
        (3, 0, None, None),
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        (3, 1, "user", "a"),
    ]
    summary_df = queries.summarize_conversations(
        table(spark, conversations_to_rows(conversations) + edge_case_rows)
    )
    conversations[3] = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]

    def summarize_turns(turns):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered_length = sum(
            len("".join([*TEMPLATE.markers, *map(TEMPLATE.escape, turn)]))
            for turn in turns
        )
        return (
            len(turns),
            sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(loss_text),
            sha256(loss_text),
            rendered_length,
        )

    assert_rows_equal(
        summary_df,
        [
            (conv_id, *summarize_turns(turns))
            for conv_id, turns in conversations.items()
        ],
    )


def test_empty_input_returns_no_conversations(spark):
    assert queries.summarize_conversations(table(spark, [])).collect() == []
