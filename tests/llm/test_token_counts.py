import os
import random

import pytest
from tokenizers import Tokenizer

from retail_layers.llm.token_counts import PieceCounter, count_spliced, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["word", " ", "  ", "\n", "\t ", "don't", "'s", "é", "日本語", "🙂", "123", "...", "<|endoftext|>", "<|endof",
         " ", "\x1f", "aaaaaaaaaaaaaaaaaaaa", " the", ".", "\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def made_up(seed, parts):
    pick = random.Random(seed)
    return "".join(pick.choice(PARTS) for _ in range(parts))


def test_pieces_give_the_library_count(tokenizer):
    texts = ["", " ", "  a b ", *(made_up(seed, 60) for seed in range(400))]
    counter = PieceCounter(lambda pieces: [len(x) for x in tokenizer.encode_batch(pieces, add_special_tokens=False)])
    assert counter(texts) == [len(tokenizer.encode(x, add_special_tokens=False).ids) for x in texts]


@pytest.mark.parametrize("chunk, overlap", [(60, 20), (100, 8), (333, 40)])
def test_spliced_chunks_give_the_library_count(tokenizer, chunk, overlap):
    for seed in range(60):
        text = made_up(seed, 300)
        assert count_spliced(text, tokenizer, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_overlap_widens_where_no_word_begins(tokenizer):
    text = "start " + "x" * 5000 + " end of it"
    assert count_spliced(text, tokenizer, 300, 20) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_odd_rows(spark, docs_of):
    docs = docs_of([None, "", "a b", "a b", "x " * 1500]).selectExpr("*", "1 as n_tokens", "'k' as key")
    rows = {r.doc_id: r for r in count_tokens(docs, FILE, chunk=500).collect()}
    assert [rows[i].n_tokens for i in range(4)] == [0, 0, 2, 2]
    assert rows[4].over_limit and not rows[3].over_limit and rows[4].n_bytes == 3000
    assert count_tokens(docs.limit(0), FILE).count() == 0
