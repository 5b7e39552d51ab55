"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.tokenizing import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import (
    documents,
    numbered_rows,
    edge_case_rows,
    generate_text,
    words,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The password is a dummy test value.
    texts = [generate_text(seed, 200) for seed in range(30)]
    texts += [
        texts[0],
        texts[1] + " more",
        "too short",
        generate_text(77, 200) + " password=madeup123",
    ]
    docs = documents(spark, numbered_rows(texts) + edge_case_rows(3000))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.collect()

    def get_regular_texts(name):
        return {
            row.doc_id: row.text
            for row in stage_outputs[name]
            if row.doc_id in range(len(texts))
        }

    def count_words(name):
        return sum(len(words(row.text)) for row in stage_outputs[name])

    assert get_regular_texts("quality_rules").keys() == {*range(32), 33}
    assert get_regular_texts("near_dedup").keys() == {*range(30), 33}
    redacted = {33: texts[33].replace("madeup123", "[REDACTED]")}
    assert (
        get_regular_texts("secret_scan") == get_regular_texts("near_dedup") | redacted
    )
    assert abs(count_words("source_mixing") - 1.5 * count_words("secret_scan")) <= 2

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    encoded = (
        tokenizer.encode(row.text).ids + [0] for row in stage_outputs["source_mixing"]
    )
    expected_counts = Counter(token for ids in encoded for token in ids)
    packed = b"".join(row.ids for row in stage_outputs["best_fit_packing"])
    assert Counter(np.frombuffer(packed, "<u4").tolist()) == expected_counts


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
