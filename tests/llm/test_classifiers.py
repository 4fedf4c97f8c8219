"""The insults and labels below are made up for these tests."""

import random

import numpy as np

from retail_layers.llm.language_id import best_path, label_spans, learn_languages
from retail_layers.llm.quality import (fit_quality, fitting_bag, gradients, learn_quality, passage_statistics,
                                       score_quality)
from retail_layers.llm.toxicity import learn_chain, score_toxicity

ENGLISH = "the house and the garden were quiet in the morning when nobody had come to work yet".split()
GERMAN = "das haus und der garten waren ruhig als am morgen noch niemand zur arbeit gekommen war".split()
RUSSIAN = "дом и сад были тихими утром когда ещё никто не пришёл на работу".split()


def sentence(pick, words, n=40):
    return " ".join(pick.choice(words) for _ in range(n))


def test_spans_of_mixed_texts(spark, docs_of):
    pick = random.Random(1)
    rows = [(sentence(pick, words), lang) for lang, words in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN))
            for _ in range(20)]
    model = learn_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    english, german, russian = (sentence(pick, words) for words in (ENGLISH, GERMAN, RUSSIAN))
    mixed = f"{german}. {english} {english}! {russian}"
    found = {r.doc_id: r for r in label_spans(docs_of([mixed, None, "", "12 ...", russian]).selectExpr("*", "1 as score"), model).collect()}
    assert [x.lang for x in found[0].spans] == ["de", "en", "ru"] and found[0].lang_pred == "en"
    assert abs(found[0].spans[1].start - len(german)) < 20 and found[0].spans[2].end == len(mixed)
    assert [(found[i].lang_pred, found[i].score) for i in (1, 2, 3)] == [("und", 0)] * 3
    assert (found[4].lang_pred, found[4].score) == ("ru", 1)
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert label_spans(docs_of(["abc"]), nothing).first().lang_pred == "und"


def test_best_path_is_the_best_of_all_paths():
    pick = np.random.default_rng(2)
    for _ in range(20):
        scores = pick.normal(0, 3, (6, 3)).astype(np.float32)
        paths = np.array(np.meshgrid(*[range(3)] * 6)).reshape(6, -1).T
        totals = scores[np.arange(6), paths].sum(1) - 2.5 * (np.diff(paths, axis=1) != 0).sum(1)
        assert best_path(scores, np.array([0, 6]), 2.5).tolist() == paths[totals.argmax()].tolist()


def test_gradients_match_differences():
    pick = np.random.default_rng(3)
    bags, labels = [pick.normal(size=(n, 4)) for n in (1, 3, 5)], np.array([0.0, 1.0, 1.0])
    model = fit_quality(bags, labels, steps=2, batch=3)
    x, bounds = np.concatenate(bags), np.array([0, 1, 4, 9])

    def loss():
        out = model.forward(x, bounds)["out"]
        return -(labels * np.log(out) + (1 - labels) * np.log(1 - out)).mean()

    slope = gradients(model, x, bounds, labels)
    for name, weight in model.weights.items():
        at = tuple(0 for _ in weight.shape)
        keep = weight[at]
        weight[at] = keep + 1e-5
        above = loss()
        weight[at] = keep - 1e-5
        below = loss()
        weight[at] = keep
        assert abs((above - below) / 2e-5 - slope[name][at]) < 1e-6, name


def test_one_bad_passage_decides(spark, docs_of):
    pick = random.Random(4)
    good = [sentence(pick, ENGLISH, 300) for _ in range(60)]
    bad = [sentence(pick, ENGLISH, 230) + " " + "$$$ ### win%%% " * 30 + sentence(pick, ENGLISH, 40) for _ in range(60)]
    rows = [(x, 1) for x in good[:40]] + [(x, 0) for x in bad[:40]]
    model = learn_quality(spark.createDataFrame(rows, "text string, quality int"))
    scores = {r.doc_id: r for r in score_quality(docs_of([*good[40:], *bad[40:], None, ""]).selectExpr("*", "1 as score"), model).collect()}
    assert [scores[i].predicted for i in range(40)] == [1] * 20 + [0] * 20
    assert scores[40].score == scores[41].score
    assert score_quality(docs_of(["a"]), None).first().score == 0.5
    assert passage_statistics(["", "?"])[0].shape == passage_statistics(["a b", "c"])[0].shape


def test_passages_are_as_long_in_long_texts():
    pick = random.Random(6)
    parts = [sentence(pick, ENGLISH, 64) + " " for _ in range(1000)]
    parts[700] = "$$$ win%%% " * 64  # made up for this test
    found, bounds = passage_statistics(["".join(parts)])
    alone, _ = passage_statistics(parts)
    assert bounds.tolist() == [0, 1000]
    assert np.allclose(found[1:-1, :-1], alone[1:-1, :-1], atol=0.02)  # the last one is the text's length
    assert len(fitting_bag(found)) == 256 and len(fitting_bag(found[:9])) == 9


def test_chain_uses_earlier_categories(spark, docs_of):
    pick = random.Random(5)
    rows = []
    for i in range(400):
        rude, threat = i % 4 == 0, i % 8 == 0
        words = sentence(pick, ENGLISH, 50) + (" you nitwit" if rude else "") + (" watch out" if threat else "")
        rows.append((words, int(rude), int(threat)))
    frame = spark.createDataFrame(rows, "text string, rude int, threat int")
    chain = learn_chain(frame, ["rude", "threat"])
    assert chain.models[1].by_earlier[0] > 0
    texts = ["the garden", "the nitwit garden", None, "", "nitwit, watch out"]
    found = {r.doc_id: r for r in score_toxicity(docs_of(texts).selectExpr("*", "1 as p_rude"), chain, chain.categories).collect()}
    assert [found[i].is_rude for i in range(5)] == [False, True, False, False, True]
    assert found[4].is_threat and not found[1].is_threat
    assert not score_toxicity(docs_of(["nitwit"]), None, ["rude"]).first().is_rude
    assert learn_chain(frame.limit(0), ["rude"]) is None
