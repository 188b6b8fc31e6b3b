"""The offensive word in these tests is a made-up placeholder."""

import random

import pytest
from pyspark.errors import AnalysisException

from pitwall.llm import text_cnn
from pitwall.llm.language import LanguageModel
from pitwall.llm.stored_models import load_model, save_model
from tests.llm.corpora import SYLLABLES, generate_text


def test_language_model_round_trips_and_is_never_overwritten(spark, tmp_path):
    rng = random.Random(1)
    model_dir = str(tmp_path / "model")
    texts = [generate_text(rng, 40, lang).encode() for lang in SYLLABLES]
    model = LanguageModel.fit(texts, list(SYLLABLES), landmarks=6, ridge=0.1)
    save_model(spark, model, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, model_dir)

    loaded_model = load_model(spark, LanguageModel, model_dir)
    assert (
        loaded_model.languages == model.languages
        and (loaded_model.weights == model.weights).all()
    )
    assert (loaded_model.ngrams == model.ngrams).all()
    with pytest.raises(ValueError, match="holds no TextCnn"):
        load_model(spark, text_cnn.TextCnn, model_dir)


def test_text_cnn_scores_are_unchanged_after_reload(spark, tmp_path):
    texts = [b"ka lo mi", b"ka zorblat mi"]
    model = text_cnn.fit(texts, [0, 1], steps=5)
    save_model(spark, model, str(tmp_path / "model"))
    loaded_model = load_model(spark, text_cnn.TextCnn, str(tmp_path / "model"))
    assert list(map(loaded_model.score, texts)) == list(map(model.score, texts))
