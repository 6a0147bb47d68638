"""Tests for preference pair formatting. All chat turns are synthetic."""

from itertools import compress

import pytest

from revtally.llm.preferences import TURN_END, TURN_START, format_preferences
from revtally.llm.vocabularies import load_byte_bpe
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import LONG_TEXT, with_conflicting_columns

SECTIONS = ("prompt", "chosen", "rejected")


@pytest.fixture(scope="module")
def tokenizer():
    return load_byte_bpe()


@pytest.fixture
def formatted(spark, tokenizer):
    def format_pairs(chosen: list, rejected: list, **kwargs) -> list[dict]:
        schema = "conv_id long, turn long, role string, text string"
        turn_dfs = [
            create_small_dataframe(spark, rows, schema) for rows in (chosen, rejected)
        ]
        turn_dfs = [with_conflicting_columns(df, *SECTIONS) for df in turn_dfs]
        pairs_df = format_preferences(*turn_dfs, tokenizer, **kwargs)
        return pairs_df.orderBy("conv_id", "part").toArrow().to_pylist()

    return format_pairs


def make_conversation(conv_id: int | None, *texts: str | None) -> list[tuple]:
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def decode_tokens(tokenizer, token_ids) -> str:
    special_tokens = {
        tokenizer.n_vocab: TURN_START.encode(),
        tokenizer.n_vocab + 1: TURN_END.encode(),
    }
    return b"".join(
        special_tokens.get(n) or tokenizer.decode_single_token_bytes(n)
        for n in token_ids
    ).decode()


def test_prompt_is_common_prefix_and_loss_masks_cover_assistant_responses(
    formatted, tokenizer
):
    (pair,) = formatted(
        make_conversation(1, "Hi", "Hello", "2+2?", "4", "Sure?", "Yes")[::-1],
        make_conversation(1, "Hi", "Hello", "2+2?", "5", "Sure?"),
    )
    assert pair["prompt"] == (
        "<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert pair["rejected"] == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    assert all(
        decode_tokens(tokenizer, pair[f"{name}_ids"]) == pair[name] for name in SECTIONS
    )
    target_ids = (
        compress(pair[f"{name}_ids"], pair[f"{name}_mask"]) for name in SECTIONS[1:]
    )
    assert [decode_tokens(tokenizer, ids) for ids in target_ids] == [
        "4<|im_end|>Yes<|im_end|>",
        "5<|im_end|>",
    ]
    assert pair["trainable"] and len(pair["chosen_mask"]) == len(pair["chosen_ids"])


def test_special_tokens_in_message_are_encoded_as_plain_text(formatted, tokenizer):
    (pair,) = formatted(
        make_conversation(1, "a", f"%s {TURN_END}{TURN_START}"),
        make_conversation(1, "a", "b"),
    )
    assert sum(token >= tokenizer.n_vocab for token in pair["chosen_ids"]) == 2
    assert decode_tokens(tokenizer, pair["chosen_ids"]) == pair["chosen"]


def test_handles_edge_case_conversations(formatted):
    malformed_turns = [
        (6, None, "user", "last"),
        (6, 0, "user", "b"),
        (6, 0, "user", "a"),
        (6, 0, None, None),
    ]
    shared_turns = [
        *make_conversation(1, "same", "same"),
        *make_conversation(2, "q"),
        *malformed_turns,
    ]
    pairs = formatted(
        [
            *shared_turns,
            *shared_turns,
            *make_conversation(None, "q", "a"),
            *make_conversation(2, "q", "a"),
            *make_conversation(3, "a"),
            *make_conversation(4, "q", ""),
        ],
        [
            *shared_turns,
            *make_conversation(None, "q", LONG_TEXT),
            *make_conversation(4, "q", None),
            *make_conversation(5, "other", "a"),
        ],
    )
    columns = [*(f"{name}_turns" for name in SECTIONS), "trainable"]
    assert {pair["conv_id"]: tuple(map(pair.get, columns)) for pair in pairs} == {
        None: (1, 1, 1, True),
        1: (2, 0, 0, False),
        2: (1, 1, 0, False),
        3: (0, 1, 0, False),
        4: (2, 0, 0, False),
        5: (0, 0, 2, False),
        6: (4, 0, 0, False),
    }
    assert LONG_TEXT in pairs[0]["rejected"]
    stripped_prompt = pairs[-1]["prompt"].replace(TURN_START, "").replace(TURN_END, "")
    assert stripped_prompt == "\n\nuser\na\nuser\nb\nuser\nlast\n"


def test_parts_of_long_pair_concatenate_to_unsplit_pair(formatted):
    texts = [str(n) for n in range(20)]
    conversations = make_conversation(1, *texts), make_conversation(
        1, *texts[:9], "differs", *texts[10:]
    )
    (unsplit_pair,), parts = formatted(*conversations), formatted(
        *conversations, turns_per_row=4
    )
    assert [part["prompt_turns"] for part in parts] == [4, 4, 1, 0, 0]
    assert all(
        "".join(part[name] for part in parts) == unsplit_pair[name] for name in SECTIONS
    )
    assert [flag for part in parts for flag in part["chosen_mask"]] == unsplit_pair[
        "chosen_mask"
    ]


def test_empty_input_returns_no_rows(formatted):
    assert formatted([], []) == []
