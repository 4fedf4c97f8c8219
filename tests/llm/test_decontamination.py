from retail_layers.llm.decontamination import mark_leaks

ITEM = "A farmer named Tom sells 12 apples for 3 dollars each; how much money does Tom get for all of the 12 apples?"
PLAIN = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion for the old king"


def leaks(spark, docs_of, texts, items=(ITEM, PLAIN, PLAIN, None, "too short")):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = mark_leaks(docs_of(texts).selectExpr("*", "1 as leaks", "2 as window", "3 as digest"), benchmark).collect()
    return {row.doc_id: [(x.item_id, x.changed) for x in row.leaks] for row in rows}


def test_copies_and_changed_values(spark, docs_of):
    other = ITEM.replace("Tom", "Ann").replace("12", "1,500").replace("3 dollars", "2.5 euros")
    mixed = ITEM.replace("Tom sells", "Ann sells").replace("for all of the 12", "for all of the 99")
    texts = [f"Some words before. {ITEM} And after.", f"Intro:\n{other}", mixed, PLAIN.upper(), PLAIN + ".\n" + PLAIN,
             None, "", "the quick brown fox jumps over a fence and runs away from all of the hens", PLAIN.upper()]
    found = leaks(spark, docs_of, texts)
    assert found == {0: [(0, False)], 1: [(0, True)], 2: [(0, True)], 3: [(1, False)], 4: [(1, False)], 5: [], 6: [], 7: [],
                     8: [(1, False)]}


def test_template_filled_at_random_is_another_text(spark, docs_of):
    item = "Give 3 pens to Tom then 3 pens to Ann then 3 cups to Tom then 4 cups to Ann and so on for 3 days"
    other = "Give 5 pens to Eva then 6 pens to Bob then 7 cups to Max then 8 cups to Ida and so on for 9 days"
    renamed = item.replace("3", "5").replace("Tom", "Eva")
    assert leaks(spark, docs_of, [other, renamed], [item]) == {0: [], 1: [(0, True)]}


def test_short_items_and_contradicting_values(spark, docs_of):
    items = ("Compute 12 + 45 - 7", "Add 3 4 5 6 7 8 9", ITEM)
    texts = ["Compute 12 + 45 - 7", "Now compute 12 + 45 - 7 at once", "Compute 12 + 45 - 8", "add 3 4 5 6 7 8 9.",
             "add 3 4 5 6 7 8", ITEM.replace("all of the 12", "all of the 99"), ITEM.replace("sells 12", "sells 99")]
    found = leaks(spark, docs_of, texts, items)
    assert found == {0: [(0, False)], 1: [(0, False)], 2: [], 3: [(1, False)], 4: [], 5: [(2, True)], 6: [(2, True)]}


def test_empty_tables(spark, docs_of):
    assert leaks(spark, docs_of, [PLAIN], items=()) == {0: []}
    assert leaks(spark, docs_of, []) == {}
