"""Tokenizer files whose rules differ: words are cut as the file says, or the file is refused."""

import json
import os

import pytest
from tokenizers import Tokenizer

from quire.llm.bpe import WordEncoder


@pytest.fixture(scope="module")
def told():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return json.load(f)


def changed(told: dict, **values) -> str:
    """The file's text with other values in its cutting rule."""
    made = json.loads(json.dumps(told))
    made["pre_tokenizer"]["pretokenizers"][0].update(values)
    return json.dumps(made)


@pytest.mark.parametrize("pattern", [r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"])
def test_words_are_cut_as_the_file_says(told, pattern):
    definition = changed(told, pattern={"Regex": pattern})
    text = "It's made-up text, isn't it?! Room 101b costs 25.50... déjà vu 12é"
    ids, decoded = WordEncoder(definition).encode(text)
    rules = Tokenizer.from_str(definition)
    expected = rules.encode(text, add_special_tokens=False).ids
    assert ids == b"".join(i.to_bytes(4, "little") for i in expected)
    assert decoded == rules.decode(expected, skip_special_tokens=False)
    assert ids != WordEncoder(json.dumps(told)).encode(text)[0]


@pytest.mark.parametrize("values", [{"pattern": {"Regex": r" ?[\p{L}]+"}}, {"pattern": {"Regex": r"\p{L}+"}}, {"pattern": {"String": " "}}, {"invert": False}, {"behavior": "Isolated"}])
def test_other_rules_are_refused(told, values):
    with pytest.raises(ValueError, match="words can't be cut"):
        WordEncoder(changed(told, **values))
    with pytest.raises(ValueError, match="must lower-case"):
        WordEncoder(json.dumps(told | {"normalizer": None}))
