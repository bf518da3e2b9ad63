"""Token counts against the tokenizer library itself (texts are made up for the tests)."""

from __future__ import annotations

import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from campaignlens.llm import tokens
from campaignlens.llm.tokens import PLAIN, count_tokens, counter, whole_tokens

TEXTS = ["", None, "Hello, hello World's don't!", "<|endoftext|> a<|endoftext|>b <|STARTOFTEXT|>", "x" * 50_000, "\x00\x1c a\x85b\xa0c",
         "été é ΣΑΣ Σ İi ǅ", "naïve ½ 12345 ² ٣", "привет, Мир! こんにちは 世界 한국어 한", "👩‍👩‍👧 ok   ​", "a  \n\t b '''s 's'S",
         "ﬁ Å ﻿hi ‮", " ", "́", "a ́b", "<|endoftext", "_under_score_ __init__"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_library(spark, path, small_dir):
    own = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    draw = random.Random(1)
    pieces = [p for t in TEXTS if t and len(t) < 1000 for p in (t, *t)]
    texts = TEXTS + own + ["".join(draw.choices(pieces, k=20)) for _ in range(500)]
    got = count_tokens(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, n_tokens int"), path)
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.id: r.n_tokens for r in got.collect()} == want


def test_plain_characters(path):
    """Every character that skips the library's normalising is treated as the library treats it."""
    library = Tokenizer.from_file(path)
    count = counter(library.to_str(), tuple(whole_tokens(library)))
    texts = [f"a{c}b {c}{c.upper()}1{c}! a {c}" for c in map(chr, range(0xFFFF)) if regex.match(f"[{PLAIN}]", c)]
    assert len(texts) > 20_000
    assert [count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_forgetting(path, monkeypatch):
    library = Tokenizer.from_file(path)
    whole = tuple(whole_tokens(library))
    assert "the" in whole
    monkeypatch.setattr(tokens, "REMEMBERED", len(whole) + 2)
    lengths = tokens.Lengths(library, whole)
    assert [lengths[w] for w in ("qqzz", "zzqq", "qzqz", "the", "qqzz")] == [
        len(library.encode(w, add_special_tokens=False).ids) for w in ("qqzz", "zzqq", "qzqz", "the", "qqzz")]
    assert len(lengths) <= len(whole) + 2


def test_other_tokenizers_are_refused(spark, path):
    with pytest.raises(ValueError):
        tokens.token_counter(spark, os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
