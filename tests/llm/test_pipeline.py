"""The corpus pipeline over a small table made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from quarry.session import run_folder

LANGUAGES = {
    "en": "the river runs under an old stone bridge and people walk there when the evening light is warm",
    "de": "der fluss fließt unter einer alten brücke und die leute gehen dort wenn das licht am abend warm ist",
}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    rng = random.Random(5)
    texts = {}
    for i in range(80):
        lang = "de" if i % 2 else "en"
        texts[i] = (" ".join(rng.choices(LANGUAGES[lang].split(), k=120)), lang)
    texts[100] = (texts[0][0], "en")  # an exact copy
    texts[101] = (texts[1][0] + " ende", "de")  # a near copy
    texts[102] = (None, None)
    texts[103] = ("12345 67890 !!", None)
    texts[104] = (texts[2][0] + " password = Zx81mQp04LkTr7 " + texts[4][0], "en")  # not a real password
    out = run_folder(spark, "test_pipeline")
    rows = [(i, t, lang, "web", len(t or ""), "clash") for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{out}/documents.parquet")

    docs = spark.read.parquet(f"{out}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, out)
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(2, 80)) | {104} <= set(kept)
    assert len({0, 100} & set(kept)) == 1 and len({1, 101} & set(kept)) == 1
    assert not {102, 103} & set(kept)
    assert "Zx81mQp04LkTr7" not in kept[104] and kept[2] == texts[2][0]

    packed = corpus_pipeline.run(spark, out).collect()
    assert {r.doc_id for r in packed} == set(kept)
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
