"""Every stage on planted rows. Insults, credentials and questions are made up for these tests."""

import random

import pytest

import corpus_pipeline
from retail_layers.llm.common import stored

QUESTION = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion for the old king"
SECRET = "Xk29fLq0Zr81"
#: Columns that a table of documents may have besides its own, named like results of the stages.
OTHERS = "p_toxic string, is_toxic string, digest string, leaks string, secrets string, `a.b` string, window bigint"
SCHEMA = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {OTHERS}"


def write_folder(spark, path, texts, toxic, items):
    """A source folder; ``texts`` and ``toxic`` are keyed by doc_id."""
    docs = [(i, text, None if text is None else "en", "src0", None if text is None else len(text),
             *(f"{name} {i}" for name in "abcdef"), (1 << 60) + i if i % 2 else None) for i, text in texts.items()]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts if i < 400],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    words = ["".join(pick.choices("abdegiklmnorstu", k=6)) for _ in range(500)]

    def prose(n=80):
        return " ".join(pick.choices(words, k=n))

    found = {i: prose() + (" you nitwit" if i % 4 == 0 else "") for i in range(400)}
    return found | {
        900: found[1] + " changed", 901: found[1], 902: f"{prose()} {QUESTION} {prose()}",
        903: f"{prose()} password = {SECRET} {prose()}", 904: None, 905: "", 906: prose(30_000),
        907: f"{prose()} nitwit {prose()}"}


def test_stages_remove_what_is_planted_and_nothing_else(spark, tmp_path, texts):
    toxic = {i for i in texts if i < 400 and i % 4 == 0}
    folder = write_folder(spark, tmp_path, texts, toxic, [QUESTION])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, ids = {r.doc_id: r for r in docs.collect()}, set(texts)
    removed = [toxic | {907}, {900, 901, 905}, {902}, set()]  # null and empty texts are copies
    for (name, stage), gone in zip(corpus_pipeline.STAGES, removed):
        docs = stored(stage(spark, docs, folder), "stage")
        ids -= gone
        rows = {r.doc_id: r for r in docs.collect()}
        assert set(rows) == ids and docs.count() == len(ids), name
        assert docs.columns == list(given[1].__fields__), name
        assert all(row == given[i] for i, row in rows.items() if i != 903), name
    changed = rows[903]
    assert SECRET not in changed.text and changed.n_chars == len(changed.text)
    assert changed[5:] == given[903][5:]
    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == ids and len({(r.batch, r.row) for r in packed}) == len(packed)


def test_empty_tables(spark, tmp_path):
    folder = write_folder(spark, tmp_path, {}, set(), [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_repeated_rows_without_labels_or_questions(spark, tmp_path):
    folder = write_folder(spark, tmp_path, {500: "one text", 501: None}, set(), [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    twice = docs.union(docs)
    counts = [stage(spark, twice, folder).count() for _, stage in corpus_pipeline.STAGES]
    assert counts == [4, 2, 4, 4, 4]
