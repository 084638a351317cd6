from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest

from starloom.llm import jobs
from starloom.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    assemble_examples,
    digest_conversations,
    format_turns,
)
from tests.llm.corpus import as_if_huge, with_conflicting_columns
from tests.support import (
    create_dataframe,
    get_physical_plan,
    read_output_table,
    collect_sorted_rows,
)

# All conversation turns defined in this file are synthetic.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "?": "[INST]",
    "-": None,
}


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, Random(1).sample(rows, len(rows)), TURNS_SCHEMA)
    )


def test_applies_template_with_loss_only_on_assistant_text(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "a</s>\\b"),
        (1, 2, "assistant", "Ok"),
    ]
    formatted_df = format_turns(make_turns_df(spark, rows))
    example = assemble_examples(formatted_df).first()
    assert (
        example.text
        == r"<s>[SYSTEM]Be brief.[/SYSTEM][INST]a<\/s>\\b[/INST][REPLY]Ok</s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["Ok"]
    assert example.in_order
    assert "Python" not in get_physical_plan(formatted_df)


def test_flags_invalid_role_transitions_across_chunks(spark):
    error_masks = {
        "suauattaua": "..........",
        "auua": "x.x.",
        "uauuaus": "...x..x",
        "ua?ua": "..xx.",
        "ua-au": "..xx.",
    }
    rows = [
        (n, t, ROLES[r], "")
        for n, role_codes in enumerate(error_masks)
        for t, r in enumerate(role_codes)
    ]
    with as_if_huge(spark):
        actual = collect_sorted_rows(
            format_turns(make_turns_df(spark, rows)), "conv_id", "position", "in_order"
        )
    expected = enumerate(error_masks.values())
    assert actual == [
        (n, t, flag == ".") for n, mask in expected for t, flag in enumerate(mask)
    ]


def test_adversarial_text_round_trips(spark):
    rng = Random(2)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$0",
        "é😀",
        " ",
    ]
    turns = [
        (rng.choice("sua?t"), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
        for _ in range(400)
    ]
    turns = [(ROLES[role], text) for role, text in turns] + [
        ("assistant", "long </s>" * 100_000)
    ]
    rows = [(1, 5 * n - 70, *turn) for n, turn in enumerate(turns)]
    with as_if_huge(spark):
        examples = collect_sorted_rows(
            assemble_examples(format_turns(make_turns_df(spark, rows)), 64),
            "part",
            "text",
        )
    assert len(examples) == 7
    assert INSTRUCT.parse("".join(text for _, text in examples)) == turns


def test_digests_handle_null_tied_and_duplicate_turns(spark):
    rows = [
        (None, 0, "user", None),
        (None, 1, "assistant", "b</s>😀"),
        (None, 1, "assistant", "b</s>😀"),
        (None, 1, "assistant", "c"),
        (None, 1, None, "d"),
        (None, None, "assistant", "e"),
        (3, None, None, None),
    ]
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:-1]
    )
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, "b</s>😀b</s>😀ce")
    )
    actual = collect_sorted_rows(
        digest_conversations(format_turns(make_turns_df(spark, rows)))
    )
    assert actual == [
        (3, 1, sha256(b"\n\n").hexdigest(), 0, sha256().hexdigest(), 22, False),
        (None, 6, turns_digest, 14, loss_digest, 96, False),
    ]


def test_custom_template_controls_role_order_markers_and_loss_mask(spark):
    roles = {
        "bot": Role(
            "<|bot|>", "<|end|>", ("bot",), loss_on_text=True, loss_on_closing=True
        )
    }
    template = ChatTemplate("<|go|>", ("bot",), roles)
    rows = [(1, 0, "bot", "<|end|>"), (1, 1, "bot", "</s>")]
    example = assemble_examples(
        format_turns(make_turns_df(spark, rows), template)
    ).first()
    loss_text = "".join(segment.text for segment in example.segments if segment.loss)
    assert (loss_text, example.in_order) == (r"<\|end|><|end|></s><|end|>", True)


def test_rejects_invalid_template_and_truncated_text():
    with pytest.raises(ValueError, match="two characters"):
        replace(INSTRUCT, begin="^")
    with pytest.raises(ValueError, match="No turn starts"):
        INSTRUCT.parse("<s>[INST]cut off")


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(format_turns(make_turns_df(spark, []))).count() == 0


def test_job_round_trips_sample_conversations(spark, sample_dir):
    turns_pdf = read_output_table(sample_dir, "conversations").sort_values("turn")
    expected = {
        conv_id: list(zip(rows.role, rows.text))
        for conv_id, rows in turns_pdf.groupby("conv_id")
    }
    examples = jobs.format_conversations(spark, sample_dir).collect()
    assert {row.conv_id: INSTRUCT.parse(row.text) for row in examples} == expected
