import numpy as np

from corpus_pipeline import in_a_language
from ledgerline.llm import language_id


def test_texts_in_languages_without_labels_are_left_out(spark):
    sounds = {"en": "the and ing tion with", "fr": "eau les ique é ou", "other": "zxq kvj wqx jjk"}  # made up for the test
    chance = np.random.default_rng(2)
    rows = [(i, " ".join("".join(chance.choice(sounds[kind].split(), 2)) for _ in range(30)), None if kind == "other" or i >= 150 else kind)
            for i, kind in enumerate(np.resize(list(sounds), 180).tolist())]
    docs = spark.createDataFrame([(*row, row[0] / 2, 3) for row in rows], "doc_id long, text string, lang string, score double, size int")
    found = in_a_language(spark, docs, "").collect()
    kept = {row.doc_id for row in found}
    assert all((row.score, row["size"]) == (row.doc_id / 2, 3) for row in found)
    assert not any(i % 3 == 2 for i in kept) and len(kept) >= 115
    assert in_a_language(spark, docs.selectExpr("doc_id", "text", "cast(null as string) as lang"), "").count() == 180


def test_every_labelled_text_is_learned_from(spark):
    chance = np.random.default_rng(3)
    rows = [(i, "".join(chance.choice(list("abcdefgh "[i % 2:8 + i % 2]), 40)), ("x", "y")[i % 2]) for i in range(60)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    languages, weights = language_id.fit(docs.select("lang", "text"), landmarks=8)
    found, learned = language_id.fit_all(docs, landmarks=16)
    assert found == languages and np.allclose(learned, weights, atol=1e-3 * np.abs(weights).max())
    # Far more texts than the landmarks' sample holds.
    many = spark.range(1500).selectExpr("id as doc_id", "if(id % 2 = 0, 'mama lala', 'titi kiki') as text", "if(id % 2 = 0, 'x', 'y') as lang")
    languages, weights = language_id.fit_all(many)
    assert {(row.lang, row.lang_pred) for row in language_id.predict(many, languages, weights).collect()} == {("x", "x"), ("y", "y")}
