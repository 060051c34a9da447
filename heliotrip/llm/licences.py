"""Detect licence notices in documents using only DataFrame functions.

A sparse logistic regression over unigrams and bigrams classifies each paragraph into licence families or `unknown`,
which covers ordinary text, incidental mentions and licences the model was not trained on. Probabilities are
calibrated on held-out examples. A prediction counts only if one of that family's templates confirms it, and evidence
from all confirmed paragraphs is summed per document. The model is embedded in the query plan as a literal, so a scan
is a single pass with no join or shuffle.

Spark ML fits the model on examples generated from `licence_texts` and mixed with a bounded sample of corpus
paragraphs, plus a bounded sample of any manually labelled paragraphs. Paragraphs are never truncated.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    exp,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from heliotrip.llm.frames import (
    bounded_sample,
    nested_literal,
    select_document_columns,
    bind_once,
)
from heliotrip.llm.licence_examples import (
    HOLDOUT_MODULUS,
    generate_examples,
    select_split,
)
from heliotrip.llm.licence_templates import (
    LicenceTemplates,
    word_bigrams,
    plain_words,
    tokenise_words,
)
from heliotrip.llm.licence_texts import (
    FAMILIES,
    NEGATIONS,
    PROPRIETARY,
    STOP_WORDS,
    UNKNOWN,
    LicenceFamily,
)
from heliotrip.sources.scratch import materialise

MAX_BACKGROUND_PARAGRAPHS = 1000
MAX_LABELLED_PARAGRAPHS = 10_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.7
# A citation carries the same weight as this many aligned bigrams of a notice.
CITATION_BIGRAMS = 5
# A family with less than this fraction of the top family's evidence is treated as an incidental mention.
MIN_EVIDENCE_SHARE = 1 / 8

# A line break ends a paragraph, unless it follows a word or a comma and the next line starts with a word.
_PARAGRAPH_BREAK_PATTERN = (
    r"\n(?:(?<![\p{L},][ \t\r]{0,4}\n)|(?![ \t#*/]*[(\"]?\p{L}))\s*"
)
# Paragraphs that match this pattern, or share an n-gram of this size with a known notice, are not used as background.
_NOTICE_CANDIDATE_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|permission|\bcc\b|gpl"
_NOTICE_NGRAM_SIZE = 5
# Negations are features only within bigrams. As a unigram, a negation would suppress every grant in its paragraph.
_UNINFORMATIVE_WORDS = STOP_WORDS.union(*map(plain_words, NEGATIONS))
_EXAMPLES_PER_FAMILY = 160
_WEIGHT_BUCKETS = 2048
# Smooth held-out labels according to the sample size per family (Platt, 1999). Without smoothing, perfectly
# separable labels would push every probability to 0 or 1.
_LABEL_SMOOTHING = 1 / (_EXAMPLES_PER_FAMILY / HOLDOUT_MODULUS + 2)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier. Class 0 is `UNKNOWN`, and `weights` holds only n-grams with a non-zero coefficient."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: LicenceTemplates
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def has_weight(self, words: Column) -> Column:
        """Pre-filter that skips bigram generation for most paragraphs. False only if no weighted n-gram occurs."""
        keywords = sorted(
            {
                max(filter(_is_informative, ngram.split()), key=len)
                for ngram in self.weights
            }
        )
        return exists(words, lambda word: word.isin(keywords))

    def likely_families(self, ngrams: Column) -> Column:
        """Return each `family` more likely than `UNKNOWN`, by descending `probability` relative to `UNKNOWN`.

        Probabilities are not normalised across families, since one paragraph may offer a choice of licences.
        """

        def rank_families(logits: Column) -> Column:
            def score_family(logit: Column, family: Column) -> Column:
                neg_log_odds = (
                    logits[0] - logit
                ) / self.temperature + self.unknown_bias
                return struct(
                    neg_log_odds.alias("doubt"),
                    family.alias("family"),
                    _sigmoid(-neg_log_odds).alias("probability"),
                )

            scores = zip_with(
                logits, nested_literal(self.classes, "array<string>"), score_family
            )
            return sort_array(
                F.filter(
                    scores, lambda score: (score.doubt < 0) & (score.family != UNKNOWN)
                )
            )

        return bind_once(self.logits(ngrams), rank_families)

    def logits(self, ngrams: Column) -> Column:
        """Return each class's intercept plus the weights of the distinct n-grams present."""
        # Map lookups in Spark are linear scans, so hash the weights into many small maps.
        buckets: list[dict[str, list[float]]] = [{} for _ in range(_WEIGHT_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _WEIGHT_BUCKETS][ngram] = weights
        weight_table = nested_literal(buckets, "array<map<string, array<double>>>")

        def get_weights(ngram: Column) -> Column:
            return try_element_at(
                weight_table[crc32(ngram.cast("binary")) % _WEIGHT_BUCKETS], ngram
            )

        matched_ngrams = array_distinct(
            F.filter(ngrams, lambda ngram: get_weights(ngram).isNotNull())
        )
        intercepts = nested_literal(self.intercepts, "array<double>")
        return aggregate(
            matched_ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, get_weights(ngram), lambda a, b: a + b),
        )


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
    labelled: DataFrame | None = None,
    max_labelled: int = MAX_LABELLED_PARAGRAPHS,
) -> LicenceModel:
    """Fit and calibrate a model, using at most `max_paragraphs` from `docs` as background text. `docs` may be empty.

    `labelled` paragraphs (`text`, `family`) add wording the templates do not cover. At most `max_labelled` distinct
    rows are used. A family that is not in `families` is treated as `UNKNOWN`, and rows with a null are dropped.
    """
    classes = [UNKNOWN, *families]
    background = _sample_background_paragraphs(docs, families, max_paragraphs)
    manual_examples = (
        []
        if labelled is None
        else _sample_labelled_examples(labelled, families, max_labelled)
    )
    vocab_examples = [
        *generate_examples(families, [], _EXAMPLES_PER_FAMILY, held_out=False),
        *(x for x in manual_examples if x[0] != UNKNOWN),
    ]
    ngram_counts = Counter(
        ngram for _, text in vocab_examples for ngram in _extract_ngrams(text)
    )
    vocabulary = {
        ngram
        for ngram, count in ngram_counts.items()
        if count > 1 and any(map(_is_informative, ngram.split()))
    }

    def table(per_family: int, *, held_out: bool) -> DataFrame:
        examples = [
            *generate_examples(families, background, per_family, held_out=held_out),
            *select_split(manual_examples, held_out=held_out),
        ]
        rows = [
            {
                "label": classes.index(name),
                "grams": sorted(_extract_ngrams(text) & vocabulary),
            }
            for name, text in examples
        ]
        rows_literal = nested_literal(
            rows, "array<struct<label int, grams array<string>>>"
        )
        return materialise(
            docs.sparkSession.range(1, numPartitions=1).select(inline(rows_literal)),
            "notices",
        )

    vectoriser = CountVectorizerModel.from_vocabulary(
        sorted(vocabulary), "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    )
    lr_model = regression.fit(
        vectoriser.transform(table(_EXAMPLES_PER_FAMILY, held_out=False))
    )
    coefficients = lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    weights = {
        ngram: ngram_weights
        for ngram, ngram_weights in zip(sorted(vocabulary), coefficients)
        if any(ngram_weights)
    }
    model = LicenceModel(
        classes,
        lr_model.interceptVector.toArray().round(4).tolist(),
        weights,
        LicenceTemplates(families),
    )
    return _calibrate(
        model, table(_EXAMPLES_PER_FAMILY // HOLDOUT_MODULUS, held_out=True)
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Return one row per input row with `doc_id`, primary `licence`, sorted `licences`, `evidence` and `findings`.

    `findings` holds each paragraph's most likely family, confirmed or not, and any other confirmed families. Each has
    a zero-based `paragraph` index, `family`, `probability`, `template_share` (1 for a citation), `confirmed`, and a
    `weight`: its probability times the number of confirming bigrams. `evidence` sums confirmed weights per `family`,
    ordered by descending weight, then name. `licence` is its first family, or `UNKNOWN` if it is empty. `PROPRIETARY`
    counts only when no other family is confirmed, and `licences` excludes incidental mentions.

    Null or empty text has no findings, and long text is not truncated. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """

    def build_finding(
        paragraph_index: Column, prediction: Column, features: Column
    ) -> Column:
        is_cited = array_contains(features.cited, prediction.family)

        def score_alignments(alignments: Column) -> Column:
            matches = F.filter(
                alignments, lambda alignment: alignment.share >= min_template_share
            )
            n_bigrams = aggregate(
                matches.n_pairs,
                is_cited.cast("int") * CITATION_BIGRAMS,
                lambda acc, x: acc + x,
            )
            return struct(
                paragraph_index.alias("paragraph"),
                *(prediction[name].alias(name) for name in ("family", "probability")),
                greatest(is_cited.cast("double"), array_max(alignments.share)).alias(
                    "template_share"
                ),
                ((prediction.probability >= min_probability) & (n_bigrams > 0)).alias(
                    "confirmed"
                ),
                (prediction.probability * n_bigrams).alias("weight"),
            )

        return bind_once(
            model.templates.aligned(prediction.family, features.pairs, features.named),
            score_alignments,
        )

    def scan_paragraph(text: Column, paragraph_index: Column) -> Column:
        def confirm_predictions(words: Column, predictions: Column) -> Column:
            named = model.templates.named(words)
            cited = model.templates.cited(text)
            features = struct(
                word_bigrams(words).alias("pairs"),
                named.alias("named"),
                cited.alias("cited"),
            )
            candidates = bind_once(
                features,
                lambda bound: transform(
                    predictions,
                    lambda pred: build_finding(paragraph_index, pred, bound),
                ),
            )
            return when(
                size(predictions) > 0,
                F.filter(
                    candidates, lambda finding, rank: finding.confirmed | (rank == 0)
                ),
            )

        def classify(words: Column) -> Column:
            predictions = model.likely_families(concat(words, word_bigrams(words)))
            return when(
                model.has_weight(words),
                bind_once(predictions, lambda bound: confirm_predictions(words, bound)),
            )

        return bind_once(tokenise_words(text), classify)

    findings = flatten(array_compact(transform(_split_paragraphs(), scan_paragraph)))
    # Use a generator so that a downstream filter on the findings does not recompute them.
    scanned_df = select_document_columns(docs).select(
        "doc_id", explode_outer(array(findings)).alias("findings")
    )
    top_evidence = get("evidence", 0)
    significant_evidence = F.filter(
        "evidence",
        lambda entry: entry.weight >= MIN_EVIDENCE_SHARE * top_evidence.weight,
    )
    return scanned_df.withColumn(
        "evidence", _aggregate_evidence(col("findings"))
    ).select(
        "doc_id",
        coalesce(top_evidence.family, lit(UNKNOWN)).alias("licence"),
        sort_array(significant_evidence.family).alias("licences"),
        "evidence",
        "findings",
    )


def _aggregate_evidence(findings: Column) -> Column:
    confirmed = F.filter(findings, lambda finding: finding.confirmed)

    def sum_negated_weights(family: Column) -> Column:
        family_findings = F.filter(confirmed, lambda finding: finding.family == family)
        return struct(
            aggregate(family_findings.weight, lit(0.0), lambda acc, x: acc - x).alias(
                "cost"
            ),
            family.alias("family"),
        )

    families = array_distinct(confirmed.family)
    eligible_families = when(
        size(families) > 1, array_remove(families, PROPRIETARY)
    ).otherwise(families)
    ranked = sort_array(transform(eligible_families, sum_negated_weights))
    return transform(
        ranked,
        lambda entry: struct(
            entry.family.alias("family"), (-entry.cost).alias("weight")
        ),
    )


def _split_paragraphs() -> Column:
    return split(coalesce("text", lit("")), _PARAGRAPH_BREAK_PATTERN)


def _extract_ngrams(text: str) -> set[str]:
    words = plain_words(text)
    return {*words, *map(" ".join, pairwise(words))}


def _is_informative(word: str) -> bool:
    return word not in _UNINFORMATIVE_WORDS and not word.isdigit()


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _softmax(logits: Column, temperature: Column, unknown_bias: Column) -> Column:
    def exponentiate(logit: Column, class_index: Column) -> Column:
        return exp(
            least(
                logit / temperature
                + when(class_index == 0, unknown_bias).otherwise(0.0),
                lit(700.0),
            )
        )

    def normalise(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return bind_once(transform(logits, exponentiate), normalise)


def _calibrate(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Return the model with the temperature and `UNKNOWN` bias that minimise held-out log loss in a grid search."""
    grid = [
        {"temperature": 2 ** (step / 3), "bias": bias / 2}
        for step, bias in product(range(-4, 5), range(-6, 7))
    ]
    scored_df = held_out.select("label", model.logits(col("grams")).alias("logits"))
    trials_df = scored_df.select(
        "*",
        inline(nested_literal(grid, "array<struct<temperature double, bias double>>")),
    )
    true_class_prob = _softmax(col("logits"), col("temperature"), col("bias"))[
        col("label")
    ]
    loss = bind_once(
        true_class_prob,
        lambda p: -(1 - _LABEL_SMOOTHING) * log(p + 1e-12)
        - _LABEL_SMOOTHING * log(1 - p + 1e-12),
    )
    losses_df = trials_df.groupBy("temperature", "bias").agg(avg(loss).alias("loss"))
    best_params = losses_df.orderBy("loss", "temperature", "bias").first()
    return replace(
        model, temperature=best_params.temperature, unknown_bias=best_params.bias
    )


def _sample_background_paragraphs(
    docs: DataFrame, families: Mapping[str, LicenceFamily], max_paragraphs: int
) -> list[str]:
    """Return one paragraph per sampled document, excluding possible notices so they are not learnt as negatives."""

    def extract_shingles(text: str) -> set[tuple[str, ...]]:
        words = plain_words(text)
        return set(zip(*(words[offset:] for offset in range(_NOTICE_NGRAM_SIZE))))

    notice_shingles = set().union(
        *(
            extract_shingles(notice)
            for family in families.values()
            for notice in family.notices
        )
    )
    paragraphs_df = bounded_sample(
        select_document_columns(docs), max_paragraphs, ["doc_id", "text"]
    ).select(_split_paragraphs().alias("all"))
    sample_df = paragraphs_df.select(
        col("all")[pmod(F.hash("all"), size("all"))].alias("text")
    )
    background_rows = sample_df.where(
        ~col("text").rlike(_NOTICE_CANDIDATE_PATTERN)
    ).collect()
    return sorted(
        text
        for (text,) in background_rows
        if notice_shingles.isdisjoint(extract_shingles(text))
    )


def _sample_labelled_examples(
    labelled: DataFrame, families: Mapping[str, LicenceFamily], max_examples: int
) -> list[tuple[str, str]]:
    examples_df = labelled.select(
        *(col(name).cast("string").alias(name) for name in ("family", "text"))
    )
    sample_df = bounded_sample(
        examples_df.dropna().distinct(), max_examples, examples_df.columns
    )
    return sorted(
        (name if name in families else UNKNOWN, text)
        for name, text in sample_df.collect()
    )
