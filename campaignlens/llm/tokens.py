"""Token counts without encoding: pre-tokens that are one token are only looked up.

Before any text is read, every string of the tokenizer's vocabulary is encoded
alone; those that give one token are the whole tokens. Texts are then cut into
pre-tokens by the tokenizer's own pattern. Whole tokens count one; only other
pre-tokens are merged by the library, once for each task while they are
remembered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

#: Pre-tokens whose counts a task remembers, and the longest that it does.
REMEMBERED, LONGEST = 500_000, 100
#: Characters that normalising only lower-cases and that all versions of Unicode class alike: Latin,
#: Cyrillic, kana, Chinese, common punctuation. Words with others go to the library whole.
PLAIN = ("\\t-\\r\\x20-\\x7E\\xA1-\\u02FF\\u0400-\\u0482\\u048A-\\u052F\\u2010-\\u2027\\u2030-\\u205E\\u20AC\\u2122"
         "\\u3001-\\u3003\\u3008-\\u3011\\u3041-\\u3096\\u30A1-\\u30FA\\u4E00-\\u9FA5")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The strings of the vocabulary that encode alone as one token."""
    strings = sorted({tokenizer.decode([i]).strip() for i in range(tokenizer.get_vocab_size())})
    return [s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e.ids) == 1]


def word_pattern(spec: str) -> str:
    """The pattern of a tokenizer's pre-tokens; fails if it works in a way that the shortcut doesn't know."""
    parts = json.loads(spec)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]
            or (splits[0]["behavior"], splits[0]["invert"], splits[1]["use_regex"]) != ("Removed", True, False)):
        raise ValueError("the tokenizer must lower-case texts and split them by a pattern of words")
    return splits[0]["pattern"]["Regex"]


class Lengths(dict):
    """Number of tokens by pre-token; unknown ones are encoded."""

    def __init__(self, tokenizer: Tokenizer, whole: tuple[str, ...]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole = tokenizer, whole

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[word] = n
        return n


@lru_cache(maxsize=2)
def counter(spec: str, whole: tuple[str, ...]) -> Callable[[str], int]:
    """A function that counts a text's tokens."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words, tokens = regex.compile(word_pattern(spec)), Lengths(tokenizer, whole)
    special = "|".join([f"[^{PLAIN}]", *[regex.escape(t["content"]) for t in json.loads(spec)["added_tokens"]]])
    odd, odd_word = regex.compile(special), regex.compile(f"[^ \\n]*?(?:{special})[^ \\n]*")

    def count(text: str) -> int:
        n = 0
        if odd.search(text):
            # No pre-token crosses a space, so these words can be encoded apart from the others.
            n = sum(map(tokens.__getitem__, odd_word.findall(text)))
            text = odd_word.sub(" ", text)
        return n + sum(map(tokens.__getitem__, words.findall(text.lower())))
    return count


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[str], Column]:
    """A column function: how many tokens a text has, without added special tokens; none if null.

    Special strings within a text are special tokens, as the library has them by
    default. ``tokenizer_path`` names a tokenizer's JSON file, which only the
    driver reads.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    word_pattern(spec)
    shared = spark.sparkContext.broadcast((spec, tuple(whole_tokens(Tokenizer.from_str(spec)))))

    @F.arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        count = counter(*shared.value)
        return pa.array([count(text.as_py() or "") for text in texts], pa.int64())
    return tokens


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to each row; null and empty texts have none."""
    return docs.withColumn("n_tokens", token_counter(docs.sparkSession, tokenizer_path)(F.col(text_col)))


def token_report(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a model's window.

    The tokenizer defaults to the lower-casing one in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
