from tidewatch.llm.benchmark_leaks import benchmark_leaks, without_leaks

ITEM = "Tom has 12 apples and gives 5 apples to his friend Anna, who walks 3 km home. How many apples are left?"


def test_items_with_other_values_are_found(spark, make_docs):
    docs = [
        f"Some words before. {ITEM} And after.",
        "Then Mary has 40 apples and gives 7 apples to his friend Bob, who walks 9 miles home. How many apples are left?",
        "Tom has 12 apples and nothing else happens to any of them in this text, which goes on for a while.",
        None, "", "12 13 14 15 16 17 18 19 20 21 22 23", ITEM.replace("\x20", "\n"),
        ITEM.upper(), f"so {ITEM.lower()}", ITEM.replace(" ", "  "),
    ]
    items = spark.createDataFrame([(7, ITEM), (8, "too short"), (9, None), (10, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exact for r in benchmark_leaks(spark, make_docs(docs), items).collect()}
    assert got == {(0, 7): True, (1, 7): False, (6, 7): True, (7, 7): True, (8, 7): True, (9, 7): True}
    left = without_leaks(spark, make_docs(docs), items)
    assert {2, 3, 4, 5} == {r.doc_id for r in left.collect()} and left.columns == make_docs(docs).columns
    assert benchmark_leaks(spark, make_docs(docs).where("false"), items).count() == 0
    assert benchmark_leaks(spark, make_docs(docs), items.where("false")).count() == 0


def test_one_value_must_stand_for_one_value(spark, make_docs):
    item = "a number 5 is added to b and then 5 is taken from c so that 5 is left for d"
    docs = [item.replace("5", "8"), item.replace("5", "1", 1).replace("5", "2", 1)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(spark, make_docs(docs), items).collect()} == {0}


def test_item_of_one_window_inside_a_sentence(spark, make_docs):
    items = spark.createDataFrame([(1, "Every word here counts as one window only")], "item_id long, text string")
    docs = make_docs(["it says Every word here counts as one window only", "Every word here counts as one window only."])
    assert benchmark_leaks(spark, docs, items).count() == 2


def test_short_items_are_found_whole(spark, make_docs):
    items = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "12 + 30 = 42")], "item_id long, text string")
    docs = make_docs(["he asked: what is 7 times 8? And", "so 12 + 30 = 42 holds", "What was 7 times 8?", "12 30"])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, docs, items).collect()} == {(0, 1), (1, 2)}


def test_documents_with_columns_named_like_internal_ones(spark):
    docs = spark.createDataFrame([(1, ITEM, 1, 2, 3, 4), (2, "clean", 1, 2, 3, 4), (2, "clean", 1, 2, 3, 4)], "doc_id long, text string, leaked int, key int, row int, width int")
    left = without_leaks(spark, docs, spark.createDataFrame([(7, ITEM)], "item_id long, text string"))
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [(2, "clean", 1, 2, 3, 4)] * 2
