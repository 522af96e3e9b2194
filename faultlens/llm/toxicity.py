"""Toxicity classification with a chain of linear models.

The chain predicts one category after the other. Each model is a logistic
regression that sees the words of a text and the probabilities of all earlier
categories. While training, those probabilities are out-of-fold: they come
from models that did not see the row, as they will when new texts are scored.

Labels say only whether a text is toxic, while insults differ by language. The
categories are therefore "toxic in language x" for the languages with the most
toxic examples, and last "toxic" itself, which decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let
from .storage import stored

SAMPLE_ROWS = 20_000  # labelled documents used for training, whatever the size of the corpus
VOCABULARY = 1_000
LANGUAGES = 4
FOLDS = 2
THRESHOLD = 0.5
TOXIC = "toxic"
_STEMS = (4, 5, 6)


def terms(text: Column) -> Column:
    """The distinct lower-case words of a text, and for each the stems (first 4, 5 and 6 letters) that are shorter.

    Several words can share a stem, which is then repeated. Stems catch inflected and newly built forms of a word seen in training.
    """
    words = F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+"), lambda w: w != ""))

    def stems(words: Column, length: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > length)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))

    return let(words, lambda words: F.flatten(F.array(words, *[stems(words, length) for length in _STEMS])))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang", label_col: str = "toxic", rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """(terms, lang, toxic) of at most ``rows`` labelled documents, chosen by a hash of their id."""
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = known.select(id_col, F.col(label_col).cast("double").alias("_toxic")).orderBy(F.xxhash64(id_col), "_toxic").limit(rows)
    # At most ``rows`` ids and numbers, so the broadcast is bounded.
    return documents.join(F.broadcast(chosen.dropDuplicates([id_col])), id_col).select(
        F.array_distinct(terms(F.col(text_col))).alias("terms"), F.col(lang_col).alias("lang"), F.col("_toxic").alias(TOXIC)
    )


def _telling_terms(sample: DataFrame, size: int) -> list[str]:
    """The terms that speak most for toxicity: frequent in toxic texts and rare in others."""
    toxic = F.col(TOXIC)
    totals = sample.agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean")).first()
    if not totals["toxic"]:
        return []
    counts = (
        sample.select(F.explode("terms").alias("term"), TOXIC)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean"))
        .filter("toxic > 1")
    )
    odds = (F.col("toxic") / totals["toxic"]) / ((F.col("clean") + 0.5) / (totals["clean"] + 1))
    return [r.term for r in counts.orderBy((F.col("toxic") * F.log(odds)).desc(), "term").limit(size).select("term").collect()]


@dataclass(frozen=True)
class Link:
    """One fitted category: a weight for each known term and for each earlier category's probability."""

    category: str
    intercept: float
    term_weights: dict[str, float]
    earlier_weights: list[float]

    def probability(self, known: Column, earlier: list[Column]) -> Column:
        score = F.lit(self.intercept)
        if self.term_weights:
            weights = F.create_map(*[F.lit(x) for pair in self.term_weights.items() for x in pair])
            score += F.aggregate(known, F.lit(0.0), lambda total, term: total + F.coalesce(weights[term], F.lit(0.0)))
        for weight, column in zip(self.earlier_weights, earlier):
            score += weight * column
        return 1 / (1 + F.exp(-score))


@dataclass(frozen=True)
class ToxicityChain:
    """Links in the order of their categories; the last category is ``toxic``."""

    links: tuple[Link, ...]

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """``documents`` with ``toxicity`` (probability) and ``toxicity_by_category`` (map).

        Texts without any known word, null ones included, get the base rate.
        A chain fitted without toxic examples gives 0 to every text.
        """
        if not self.links:
            return documents.withColumns({"toxicity": F.lit(0.0), "toxicity_by_category": F.lit(None).cast("map<string,double>")})
        # One expression, so that a filter on the result is not evaluated link by link over and over.
        scored = documents.withColumn("_chain", self.probabilities(F.col(text_col)))
        categories = F.array(*[F.lit(link.category) for link in self.links])
        return scored.withColumns(
            {"toxicity": F.col("_chain")[len(self.links) - 1], "toxicity_by_category": F.map_from_arrays(categories, F.col("_chain"))}
        ).drop("_chain")

    def probabilities(self, text: Column) -> Column:
        """The probability of every category, in order, as one expression."""
        vocabulary = sorted({term for link in self.links for term in link.term_weights})
        known = F.array_intersect(terms(text), F.array(*map(F.lit, vocabulary)).cast("array<string>"))

        def probabilities(known: Column, earlier: list[Column]) -> Column:
            if len(earlier) == len(self.links):
                return F.array(*earlier)
            following = self.links[len(earlier)].probability(known, earlier)
            return let(following, lambda p: probabilities(known, [*earlier, p]))

        return let(known, lambda known: probabilities(known, []))


def _fit_link(rows: DataFrame, category: str, label: str, vocabulary: list[str], earlier: list[str]) -> Link:
    # L1 leaves weight only on terms that tell; scaling the inputs would favour rare ones.
    learner = LogisticRegression(
        featuresCol="_inputs", labelCol=label, regParam=1e-4, elasticNetParam=1.0, maxIter=20, standardization=False
    )
    inputs = VectorAssembler(inputCols=["_counts", *earlier], outputCol="_inputs").transform(rows)
    # Every iteration is a job over the bounded sample, so few tasks are faster than many.
    model = learner.fit(inputs.select("_inputs", label).coalesce(4))
    weights = model.coefficients.toArray().tolist()
    by_term = {term: weight for term, weight in zip(vocabulary, weights) if weight}
    # With no example of a class the intercept is infinite; a large one behaves alike.
    return Link(category, min(max(model.intercept, -30.0), 30.0), by_term, weights[len(vocabulary) :])


def fit_chain(sample: DataFrame, languages: int = LANGUAGES, folds: int = FOLDS, vocabulary: int = VOCABULARY) -> ToxicityChain:
    """Fit the chain on a labelled sample with columns terms, lang and toxic (0 or 1)."""
    sample = stored(sample, "toxicity-sample")
    words = sorted(_telling_terms(sample, vocabulary))
    if not words:
        return ToxicityChain(())
    examples = sample.filter(F.col("lang").isNotNull()).groupBy("lang").agg(F.sum(TOXIC).alias("n")).filter("n > 0")
    common = [r.lang for r in examples.orderBy(F.desc("n"), "lang").limit(languages).collect()]
    labels = {f"toxic in {lang}": F.when(F.col("lang") == lang, F.col(TOXIC)).otherwise(0.0) for lang in common}
    labels[TOXIC] = F.col(TOXIC)
    counter = CountVectorizerModel.from_vocabulary(words, inputCol="terms", outputCol="_counts")
    rows = counter.transform(sample).select(
        "_counts",
        F.array_intersect("terms", F.array(*map(F.lit, words))).alias("_known"),
        F.pmod(F.xxhash64("terms"), F.lit(folds)).alias("_fold"),
        *[label.alias(f"_y{i}") for i, label in enumerate(labels.values())],
    )
    links, earlier = [], []
    for i, category in enumerate(labels):
        rows = stored(rows, "toxicity-features")
        links.append(_fit_link(rows, category, f"_y{i}", words, earlier))
        if category != TOXIC:
            held_out = F.lit(None).cast("double")
            for fold in range(folds):
                link = _fit_link(rows.filter(F.col("_fold") != fold), category, f"_y{i}", words, earlier)
                guess = link.probability(F.col("_known"), [F.col(c) for c in earlier])
                held_out = F.when(F.col("_fold") == fold, guess).otherwise(held_out)
            rows = rows.withColumn(f"_p{i}", held_out)
            earlier = [*earlier, f"_p{i}"]
    return ToxicityChain(tuple(links))


def classify(documents: DataFrame, chain: ToxicityChain, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with toxicity, toxicity_by_category and is_toxic (probability at least ``threshold``).

    Columns that already have one of these names are replaced.
    """
    return chain.score(documents, text_col).withColumn("is_toxic", F.col("toxicity") >= threshold)


def remove_toxic(documents: DataFrame, chain: ToxicityChain, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that are not toxic, with all their columns as they were."""
    if not chain.links:
        return documents
    return documents.filter(chain.probabilities(F.col(text_col))[len(chain.links) - 1] < threshold)
