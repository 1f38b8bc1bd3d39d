"""License notice detection using a paragraph classifier and template matching.

A multinomial logistic regression over sparse unigram and bigram features assigns each paragraph
a license family or the unknown class. The margin over unknown is calibrated on a holdout set. A
prediction is confirmed if the paragraph shares enough bigrams with a template of that family and
contains a bigram typical of it, so boilerplate common to all notices cannot confirm a match.

The fitted model is embedded in the plan as literals, so scoring is a single pass with no shuffle
or Python UDF.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybrook.llm.corpus import collection_literal, hash_bucket
from tallybrook.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from tallybrook.session import materialize

UNKNOWN = "unknown"
LINE_BREAK = r"\r\n|\r|\n"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
BACKGROUND_PARAGRAPHS = 2000

_VARIANTS_PER_TEMPLATE = 30
# A fragment of a template needs roughly this many bigrams to be confirmed.
_MIN_BIGRAMS = 6
# Maximum number of families that can share a typical bigram, since related licenses share wording.
_RELATIVES = 4


@dataclass(frozen=True)
class LicenseModel:
    """Fitted license classifier.

    ``families`` starts with the unknown class; ``weights`` maps n-grams to per-family coefficients.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    calibration_slope: float
    calibration_shift: float
    template_pairs: dict[str, list[list[str]]]

    def typical_pairs(self) -> dict[str, list[str]]:
        by_family = {
            family: set().union(*bigrams)
            for family, bigrams in self.template_pairs.items()
        }
        family_counts = Counter(
            bigram for bigrams in by_family.values() for bigram in bigrams
        )
        rare_bigrams = {
            bigram for bigram, n in family_counts.items() if n <= _RELATIVES
        }
        return {
            family: sorted(bigrams & rare_bigrams)
            for family, bigrams in by_family.items()
        }


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_negative_samples: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train the classifier on ``templates`` (paragraphs by family), augmented with word dropout.

    The unknown class is trained on hard negatives and up to ``max_negative_samples`` paragraphs
    sampled from ``docs``, excluding those similar to a template. About a quarter of the examples
    are held out for calibration.
    """
    families = [UNKNOWN, *templates]
    labelled = _build_labelled_examples(
        docs.sparkSession, [HARD_NEGATIVES, *templates.values()]
    )
    template_bigrams = {family: [] for family in families}
    ngram_counts = {}
    for label, bigrams, ngrams in labelled.select(
        "label", _bigrams(), _ngrams()
    ).collect():
        template_bigrams[families[label]].append(list(dict.fromkeys(bigrams)))
        ngram_counts |= {ngram: ngram_counts.get(ngram, 0) + 1 for ngram in ngrams}
    del template_bigrams[UNKNOWN]
    # Spark map lookups are linear scans, so put the most frequent n-grams first.
    vocabulary = sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))

    examples = _augment_with_word_dropout(labelled).unionByName(
        _sample_negative_examples(docs, template_bigrams, max_negative_samples)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples = vectorizer.transform(examples.withColumn("grams", _ngrams()))
    examples = materialize(examples.select("label", "draw", "features").coalesce(1))
    is_holdout = F.col("draw") % 4 == 0

    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(examples.filter(~is_holdout))
    holdout = classifier.transform(examples.filter(is_holdout)).select(
        (F.col("label") > 0).cast("int").alias("label"),
        array_to_vector(F.array(_logit_margin(vector_to_array("rawPrediction")))).alias(
            "features"
        ),
    )
    calibrator = LogisticRegression(regParam=1e-4, maxIter=15).fit(holdout)
    return LicenseModel(
        families,
        dict(
            zip(vocabulary, classifier.coefficientMatrix.toArray().T.round(4).tolist())
        ),
        classifier.interceptVector.toArray().round(4).tolist(),
        float(calibrator.coefficients[0]),
        calibrator.intercept,
        template_bigrams,
    )


def find_notices(
    docs: DataFrame, model: LicenseModel, separator: str = LINE_BREAK
) -> DataFrame:
    """Return one row per paragraph classified as a license notice.

    The columns are ``doc_id``, ``paragraph_no`` (zero-based), ``paragraph``, ``probability``,
    ``family``, ``similarity`` to the family's nearest template, and ``confirmed``. Null and
    empty texts produce no rows. Ties are broken by the order of families in the model.
    """
    weights = collection_literal(model.weights, "MAP<STRING, ARRAY<DOUBLE>>")
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in model.weights)
    matched_ngrams = F.array_distinct(
        F.expr(f"filter(grams, gram -> gram IN ({vocabulary_sql}))")
    )
    logits = F.aggregate(
        matched_ngrams,
        collection_literal(model.intercepts, "ARRAY<DOUBLE>"),
        lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
    )
    log_odds = (
        model.calibration_slope * _logit_margin(F.col("logits"))
        + model.calibration_shift
    )
    family_logits = F.slice("logits", 2, len(model.families) - 1)
    family = F.lit(model.families)[
        F.array_position(family_logits, F.array_max(family_logits)).cast("int")
    ]
    templates = collection_literal(
        model.template_pairs, "MAP<STRING, ARRAY<ARRAY<STRING>>>"
    )
    typical_bigrams = collection_literal(
        model.typical_pairs(), "MAP<STRING, ARRAY<STRING>>"
    )[F.col("family")]
    is_confirmed = (F.col("similarity") >= MIN_SIMILARITY) & F.arrays_overlap(
        _bigrams(), typical_bigrams
    )

    paragraphs = F.posexplode(F.split("text", separator)).alias(
        "paragraph_no", "paragraph"
    )
    return (
        docs.select("doc_id", paragraphs)
        .withColumn("words", _tokenize(F.col("paragraph")))
        .withColumn("grams", _ngrams())
        # The explode blocks predicate pushdown, which would score each paragraph again.
        .withColumn("logits", F.explode(F.array(logits)))
        .withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        .filter(F.col("probability") >= MIN_PROBABILITY)
        .withColumn("family", family)
        .withColumn("similarity", _template_similarity(templates[F.col("family")]))
        .withColumn("confirmed", is_confirmed)
        .drop("words", "grams", "logits")
    )


def document_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``(doc_id, license, probability, licenses, n_confirmed, n_unconfirmed)`` per id.

    ``license`` is the family of the first confirmed notice, or ``unknown``; ``licenses`` is a
    comma-separated list of all confirmed families. Rows with the same id, including null, are
    treated as one document.
    """
    is_confirmed = F.col("confirmed")
    first_notice = F.min(
        F.when(is_confirmed, F.struct("paragraph_no", "family", "probability"))
    )
    families = F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family"))))
    return (
        find_notices(docs, model)
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(first_notice["family"], F.lit(UNKNOWN)).alias("license"),
            first_notice["probability"].alias("probability"),
            F.array_join(families, ",").alias("licenses"),
            F.count_if(is_confirmed).alias("n_confirmed"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )


def _build_labelled_examples(
    spark: SparkSession, paragraphs_by_label: Sequence[Sequence[str]]
) -> DataFrame:
    """Tokenize each paragraph into a ``(label, words)`` row."""
    paragraphs = collection_literal(
        [list(texts) for texts in paragraphs_by_label], "ARRAY<ARRAY<STRING>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(paragraphs).alias("label", "texts"))
        .select("label", F.explode("texts").alias("text"))
        .select("label", _tokenize(F.col("text")).alias("words"))
    )


def _augment_with_word_dropout(examples: DataFrame) -> DataFrame:
    """Generate variants of each paragraph, dropping about 10% of the words from each variant."""
    variant_id = F.col("draw")
    retained_words = F.filter(
        "words", lambda word, i: hash_bucket(10, variant_id, i, word) > 0
    )
    variants = examples.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS_PER_TEMPLATE)))
    )
    return variants.select(
        "label", variant_id.cast("long"), retained_words.alias("words")
    )


def _sample_negative_examples(
    docs: DataFrame, template_bigrams: Mapping[str, list], limit: int
) -> DataFrame:
    """Sample documents by id hash and take at most one unknown-class paragraph from each."""
    sampled_keys = (
        docs.select(F.xxhash64("doc_id").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(limit)
    )
    lines = F.split("text", LINE_BREAK)
    paragraph = F.get(lines, F.pmod("draw", F.size(lines)).cast("int"))
    templates = collection_literal(
        sum(template_bigrams.values(), []), "ARRAY<ARRAY<STRING>>"
    )
    return (
        docs.select(F.xxhash64("doc_id").alias("draw"), "text")
        .dropna()
        .join(F.broadcast(sampled_keys), "draw")
        .groupBy("draw")
        .agg(F.min(paragraph).alias("paragraph"))
        .select(
            F.lit(0).alias("label"),
            "draw",
            _tokenize(F.col("paragraph")).alias("words"),
        )
        .withColumn("similarity", F.explode(F.array(_template_similarity(templates))))
        .filter(F.col("similarity") < MIN_SIMILARITY / 2)
        .drop("similarity")
        .repartition(1)
        .sortWithinPartitions("draw")
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams() -> Column:
    """Return the bigrams of the ``words`` column."""
    next_words = F.slice("words", 2, F.size("words"))
    return F.transform(
        next_words, lambda word, i: F.concat(F.get("words", i), F.lit(" "), word)
    )


def _ngrams() -> Column:
    return F.concat("words", _bigrams())


def _logit_margin(logits: Column) -> Column:
    """Return the highest family logit minus the unknown-class logit."""
    return F.array_max(F.slice(logits, 2, F.size(logits))) - logits[0]


def _template_similarity(templates: Column) -> Column:
    """Return the highest bigram overlap coefficient between ``words`` and any template."""

    def max_overlap(bigrams: Column) -> Column:
        def overlap(template: Column) -> Column:
            min_size = F.least(
                F.size(template), F.greatest(F.size(bigrams), F.lit(_MIN_BIGRAMS))
            )
            return F.try_divide(F.size(F.array_intersect(bigrams, template)), min_size)

        return F.array_max(F.transform(templates, overlap))

    # Wrap the bigrams in a single-element array so they are computed once, not per template.
    return F.zeroifnull(
        F.transform(F.array(F.array_distinct(_bigrams())), max_overlap)[0]
    )
