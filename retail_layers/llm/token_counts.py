"""Token counts of whole documents, equal to what the tokenizer library gives.

Byte-level BPE never merges across a blank that stands between two other characters, so
ordinary texts are counted piece by piece and each different piece is encoded once. A
huge text is encoded in overlapping chunks with offsets. Two neighbours are spliced where
both begin a word at the same place: splitting into words only looks ahead, so from such a
boundary on both give the tokens of the whole text. Without one, the overlap is widened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import map_batches, read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
PIECES_KEPT = 200_000
TWO_SPACES = re.compile(r"\s\s")
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


class PieceCounter:
    """Counts tokens by piece and remembers the pieces it has seen."""

    def __init__(self, count_pieces: Callable[[list[str]], list[int]]) -> None:
        self.count_pieces = count_pieces
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = []
        for text in texts:
            regular = text[:1] != " " and text[-1:] != " " and not TWO_SPACES.search(text)
            first, *rest = text.split(" ") if regular else LONE_BLANK.split(text)
            split.append((first, rest))
        new = list({piece for _, rest in split for piece in rest} - self.known.keys())
        if len(self.known) + len(new) > PIECES_KEPT:
            self.known = {}
            new = list({piece for _, rest in split for piece in rest})
        self.known.update(zip(new, self.count_pieces([f" {piece}" for piece in new])))
        begin = self.count_pieces([first for first, _ in split])
        return [n + sum(map(self.known.__getitem__, rest)) for n, (_, rest) in zip(begin, split)]


def splits_at_blanks(tokenizer) -> bool:
    """Does the tokenizer always begin a new word at a lone blank?"""
    state = json.loads(tokenizer.to_str())
    before = state["pre_tokenizer"] or {}
    plain = all(" " not in x["content"] and not (x["lstrip"] or x["rstrip"] or x["single_word"])
                for x in state["added_tokens"])
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and not state["normalizer"] and plain)


def word_starts(encoding, begin: int) -> dict[int, int]:
    """Where each word of a chunk begins in the text, and the tokens of the chunk before it."""
    out, last = {}, None
    for i, (word, (at, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            out[begin + at] = i
        last = word
    return out


def count_spliced(text: str, tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text of any length, encoding about ``chunk`` characters at a time."""
    margin = 2 + max([len(x.content) for x in tokenizer.get_added_tokens_decoder().values()], default=0)
    begin, end, total = 0, min(chunk, len(text)), 0
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    counted = 0  # tokens at the head of this chunk that the one before it has counted
    while end < len(text):
        starts = word_starts(encoding, begin)
        sure = sorted(starts)[:-1]  # the chunk's end may cut its last word
        sure = {at for at in sure if at <= end - margin}
        width = overlap
        while True:
            next_begin = max(begin, end - width)
            next_end = min(len(text), end + max(chunk, end - next_begin))  # doubles where no word begins
            following = tokenizer.encode(text[next_begin:next_end], add_special_tokens=False)
            if next_begin == begin:  # the overlap is the whole chunk: this one replaces it
                break
            next_starts = word_starts(following, next_begin)
            common = sorted(sure & next_starts.keys() - {next_begin})
            common = [at for at in common if starts[at] >= counted]
            if common:
                total += starts[common[0]] - counted
                counted = next_starts[common[0]]
                break
            width *= 2
        begin, end, encoding = next_begin, next_end, following
    return total + len(encoding.ids) - counted


def count_tokens(rows: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 1024, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Count the tokens of every text with a ``tokenizers`` JSON file.

    Returns ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` (without begin or end tokens; special
    strings in a text count as the library takes them) and ``over_limit`` (more than ``limit``
    tokens). A null text counts as empty: 0 bytes, 0 tokens. Repeated rows stay; other columns
    are ignored. The file is read where the job is planned and sent to the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)

        def plain(pieces: list[str]) -> list[int]:
            return [len(x) for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        by_piece = splits_at_blanks(tokenizer)
        counter = PieceCounter(plain) if by_piece else plain
        for batch in batches:
            texts = batch["text"].fillna("")
            tokens = pd.Series(0, index=texts.index)
            huge = (texts.str.len() > chunk) & by_piece
            for at in range(0, len(texts), 500):
                part = texts.iloc[at:at + 500][~huge.iloc[at:at + 500]]
                tokens[part.index] = counter(part.tolist())
            for i in texts.index[huge]:
                tokens[i] = count_spliced(texts[i], tokenizer, chunk)
            yield pd.DataFrame({"key": batch["key"], "n_bytes": batch["n_bytes"], "n_tokens": tokens})

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    chosen = rows.select(F.col(key).alias("key"), n_bytes.alias("n_bytes"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return (map_batches(chosen, count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the 50,000-entry byte-level vocabulary.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, source_dir, "documents"), f"{folder}/byte_bpe_50k.json")
