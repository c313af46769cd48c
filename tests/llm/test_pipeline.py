"""The stages of the corpus pipeline on documents built for the test."""

import corpus_pipeline
from tests.llm.odd_texts import ODD

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string"
ITEM = "which of these ten words of a question comes last here"


def test_each_stage_takes_effect(spark, tmp_path):
    plain = [f"the house {i} stands by the river and number {i} of {i * 7} is green" for i in range(20)]
    # The contact details are invented.
    texts = [*plain, plain[3] + " ", f"So: {ITEM.upper()}! Yes", "write to jane@mail.example.com today", *ODD]
    rows = [(i, t, "en" if i % 3 else None, None, len(t or ""), "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        if n < 4:
            assert sorted(docs.columns) == sorted(c.split()[0] for c in COLUMNS.split(", "))
            kept[name] = {r.doc_id: r for r in docs.collect()}
    odd = len(texts) - len(ODD)
    assert set(kept["language"]) == set(range(len(texts))) - {odd, odd + 1, odd + 2, odd + 3}
    assert {r.lang for r in kept["language"].values()} == {"en"}
    assert set(kept["language"]) - set(kept["near duplicates"]) == {20}
    assert set(kept["near duplicates"]) - set(kept["benchmark passages"]) == {21}
    assert kept["personal data"][22].text == "write to [EMAIL] today"
    assert kept["personal data"][22].n_chars == 22
    assert {r.doc_id for r in docs.collect()} == set(kept["personal data"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_documents_without_any_label_stay(spark):
    texts = ["the house by the river", "Ünï", "漢字", "12 + 3", " ", "", None]
    docs = spark.createDataFrame([(i, t, None, None, 0, "x") for i, t in enumerate(texts)], COLUMNS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(0, None), (1, None), (2, None)}


def test_one_copy_stays_of_rows_with_repeated_or_missing_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(5, one), (5, one), (7, one), (None, one), (None, two), (None, two), (5, three), (9, three), (8, "other")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t), "x") for i, t in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(one, 5), (two, None), (three, 5), ("other", 8)]
