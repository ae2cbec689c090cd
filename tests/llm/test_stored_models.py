"""Test that a saved and reloaded classifier matches the original in batch and streaming scoring."""

import pytest

from ledgerloom.llm import corpus
from ledgerloom.llm.language import LanguageModel, identify_languages
from ledgerloom.llm.line_quality import score_line_quality
from ledgerloom.llm.stored_models import load_model, save_model
from ledgerloom.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, read_column_by_id, documents


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (corpus.language_model, identify_languages),
        (corpus.toxicity_model, score_toxicity),
        (corpus.line_quality_model, score_line_quality),
    ],
)
def test_loaded_model_streaming_scores_match_fitted_model_batch_scores(
    spark, data_root, tmp_path, fit, score
):
    data_dir = str(data_root / "sf0.001")
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *read_column_by_id(data_dir, "documents", "text").values()],
    )
    docs.write.parquet(f"{tmp_path}/arriving")
    fitted_model = fit(spark, data_dir)
    save_model(spark, fitted_model, f"{tmp_path}/model")

    stream_df = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/arriving")
    scored = score(
        stream_df, load_model(spark, type(fitted_model), f"{tmp_path}/model")
    ).drop("text")
    writer = scored.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/scored").awaitTermination()
    streamed_rows = spark.read.parquet(f"{tmp_path}/scored").orderBy("doc_id").collect()
    for actual, expected in zip(
        streamed_rows, score(docs, fitted_model).drop("text").collect(), strict=True
    ):
        assert actual.asDict() == {
            **expected.asDict(),
            "score": pytest.approx(expected.score),
        }


def test_rejects_overwrite_and_model_type_mismatch(spark, empty_corpus_dir, tmp_path):
    untrained_model = corpus.toxicity_model(spark, empty_corpus_dir)
    path = f"{tmp_path}/model"
    save_model(spark, untrained_model, path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_model(spark, untrained_model, path)
    with pytest.raises(ValueError, match="does not hold a LanguageModel"):
        load_model(spark, LanguageModel, path)
    assert load_model(spark, ToxicityModel, path).scores(
        ["anything"]
    ) == untrained_model.scores(["anything"])
