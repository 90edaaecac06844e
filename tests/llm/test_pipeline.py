from collections import Counter

import corpus_pipeline
from cohortspark.llm.queries import read_documents
from cohortspark.runtime import materialize_columnar
from tests.llm import test_simhash
from tests.llm.corpus import counted
from tests.llm.test_mixing import assert_near_targets
from tests.llm.test_token_counts import whole_text_encoder


def collect_stage_outputs(spark, docs) -> list:
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_columnar(stage(spark, outputs[-1], "unused")))
    return outputs


def assert_each_stage_takes_effect(outputs: list) -> None:
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        counted(df, "doc_id", "text", "source") for df in outputs[:-1]
    )

    assert near_deduped <= exact_deduped < filtered < raw
    assert Counter(text for _, text, _ in exact_deduped.elements()) == Counter(
        {text for _, text, _ in filtered}
    )
    rows = list(exact_deduped)
    assert set(near_deduped) == {
        row
        for row, (doc_id, _, min_id) in zip(rows, test_simhash.brute_force(rows))
        if doc_id == min_id
    }
    assert_near_targets(list(near_deduped), mixed)

    encode = whole_text_encoder("byte_bpe_50k.json")
    expected_tokens = Counter()
    packed_tokens = Counter()
    for (doc_id, text, _), count in mixed.items():
        expected_tokens[doc_id] += count * (len(encode(text)) + 1)
    for (doc_id, length), count in counted(outputs[-1], "doc_id", "length").items():
        packed_tokens[doc_id] += count * length
    assert packed_tokens == expected_tokens


def test_pipeline_end_to_end_on_generated_documents(spark, small_tables):
    outputs = collect_stage_outputs(spark, read_documents(spark, small_tables))
    assert_each_stage_takes_effect(outputs)
    result_df = corpus_pipeline.run(spark, small_tables)
    assert counted(result_df.groupBy("doc_id").sum("length")) == counted(
        outputs[-1].groupBy("doc_id").sum("length")
    )


def test_all_stages_handle_edge_cases(spark, odd_docs):
    assert_each_stage_takes_effect(collect_stage_outputs(spark, odd_docs))


def test_all_stages_handle_empty_input(spark, no_docs):
    assert [df.count() for df in collect_stage_outputs(spark, no_docs)] == [0] * 6
