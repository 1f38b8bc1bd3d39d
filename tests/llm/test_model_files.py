import numpy as np
import pytest

from tallybrook.llm.licenses import LicenseModel
from tallybrook.llm.model_files import load_model, save_model
from tallybrook.llm.toxicity import ToxicityModel


@pytest.mark.parametrize("n_grams", [0, 50])
def test_model_arrays_round_trip_exactly(spark, work, n_grams):
    sample_normal = np.random.default_rng(0).standard_normal
    model = ToxicityModel(
        np.arange(n_grams),
        sample_normal((n_grams, 8)),
        sample_normal((8, 2)),
        sample_normal(2),
    )
    save_model(spark, model, work.path("toxicity.json"))
    loaded = load_model(spark, work.path("toxicity.json"))
    for field, values in vars(model).items():
        np.testing.assert_array_equal(getattr(loaded, field), values, strict=True)


def test_save_model_does_not_overwrite_existing_file(spark, work):
    weights = {"mit": [-0.1, 0.1], "café": [0.2, -0.2]}
    bigrams = {"MIT": [["mit license"]]}
    model = LicenseModel(["unknown", "MIT"], weights, [1.0, -1.0], 1 / 3, -0.5, bigrams)
    save_model(spark, model, work.path("licenses.json"))
    with pytest.raises(FileExistsError):
        save_model(spark, model, work.path("licenses.json"))
    assert load_model(spark, work.path("licenses.json")) == model
