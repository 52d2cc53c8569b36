from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    row_multiset,
    apply_random_edits,
    make_df,
    generate_text,
    split_words,
)
from tests.llm.test_token_counts import reference_token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, data_dir, item_text):
    items_df = make_df(spark, [(1, item_text)], "item_id long, text string")
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_removes_duplicate_low_quality_and_contaminated_text(spark, tmp_path):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    item_text = generate_text(3, 30)
    texts = {
        1: base_text,
        2: base_text,
        3: apply_random_edits(base_text, 1, 2),
        4: "too short",
        5: None,
        6: f"{generate_text(4, 80)} first\n{passage}",
        7: f"{passage}\nsecond {generate_text(5, 80)}",
        8: passage,
        9: f"{generate_text(6, 100)} {item_text}",
        10: generate_text(7, 3000),
        None: generate_text(8, 70),
    }
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    make_df(spark, rows + rows[-2:], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path, item_text)
    expected_texts = {
        doc_id: texts[doc_id].replace(passage, "") for doc_id in (1, 6, 7, 10, None)
    }
    expected_lengths = [
        len(ids) + 1
        for ids in reference_token_ids("word_bpe_49k.json", expected_texts.values())
    ]
    packed_lengths_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(packed_lengths_df.collect()) == dict(
        zip(expected_texts, expected_lengths, strict=True)
    )


def test_intermediate_stages_preserve_edge_case_rows_and_update_n_chars(
    spark, tmp_path
):
    passage = " ".join(split_words(generate_text(1, 40)))
    unchanged_rows = [
        (1, None, None, None, None),
        (None, " odd\t spaces ", "en", "web", 0),
    ]
    rows = [
        *unchanged_rows,
        (2, f"a  b {passage} c", "en", None, 9),
        (3, f"{passage} {generate_text(2, 40)}", None, None, None),
    ]
    write_benchmark(spark, tmp_path, generate_text(2, 40))
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA)
    for _, stage_fn in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.stage(stage_fn(spark, docs, str(tmp_path)))
    assert row_multiset(docs) == Counter(
        [*unchanged_rows, (2, "a  b\nc", "en", None, 6)]
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    write_benchmark(spark, tmp_path, "one")
    docs = make_df(spark, [], DOCUMENTS_SCHEMA).limit(0)
    for _, stage_fn in corpus_pipeline.STAGES:
        assert stage_fn(spark, docs, str(tmp_path)).collect() == []
