"""The whole corpus pipeline on invented documents."""

import numpy as np
import sentencepiece

import corpus_pipeline
from shelfwise.llm import jobs, language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def test_pipeline_keeps_sound_documents_once_or_twice(spark, tmp_path):
    random = np.random.default_rng(9)
    words = ["the", "of", "and", "to", "river", "stone", "garden", "letter", "winter", "market", "we", "walked", "slowly", "home"]
    texts = {k: " ".join(random.choice(words, 120)) + "." for k in range(40)}
    texts[3] = texts[1]
    # An invented credential.
    texts[5] += ' password = "hunter22secret"'
    rows = [(k, t, "en", ["a", "b", None][k % 3], len(t), "x") for k, t in texts.items()]
    rows += [(100, None, "en", "a", None, None), (101, "", None, "a", 0, None), (102, "too short", "en", None, 9, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    decoded = {r.doc_id: model.decode(r.ids) for r in found}
    assert decoded.keys() <= texts.keys() - {3} and len(decoded) > 25
    assert 1.4 <= len(found) / 39 <= 1.6 and max(sum(r.doc_id == k for r in found) for k in decoded) <= 2
    assert all(decoded[k] == texts[k] for k in decoded if k != 5)
    assert "hunter22" not in decoded.get(5, "")


def test_number_forms_are_no_letters():
    model = language_id.LanguageModel(["en"], np.zeros((language_id.BUCKETS, 1)), np.zeros(1), 1.0, 0.0)
    assert {model.predict(text) for text in ("½ ²", "①②", "Ⅷ", "12 _", "", None)} == {("und", 0.0)}
    assert model.predict("é")[0] == "en"
