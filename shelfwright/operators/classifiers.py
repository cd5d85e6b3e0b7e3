"""Naive Bayes classifiers that train on labelled books to predict missing regions and shelves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.functions import text
from shelfwright.operators.shelves import add_shelf_names
from shelfwright.primitives.frames import evaluate_once, lookup_join
from shelfwright.primitives.scratch import materialize

# Labelled rows whose key is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5
# Suffix features indicate the region even for place names not seen in training.
SUFFIX_LENGTHS = (3, 4, 5)
# Pseudocount that smooths each token's label counts, distributed according to the class priors.
SMOOTHING_PSEUDOCOUNT = 1.0


def assign_split(key: str, is_labelled: Column) -> Column:
    """Assign labelled rows to 'train' or 'test' deterministically by key, and all other rows to 'unlabelled'."""
    labelled_split = F.expr(f"if({key} % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')")
    return F.when(is_labelled, labelled_split).otherwise("unlabelled")


def predict_missing_regions(
    titles: DataFrame, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Return each guide's `predicted` region and `confidence`, along with its `split` and known `label`."""
    guides = titles.filter(F.col("beskrivelse") == codes.guide_category)
    region = F.when(F.col("land").isin(*codes.regions), F.col("land"))
    return _classify(
        guides, "title_key", region, _tokens("titel", "forfatter", "sprog")
    )


def suggest_book_shelves(
    books: DataFrame, shelves: DataFrame, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Return each book's `predicted` shelf label and `confidence`, along with its `split` and known `label`."""
    shelf = F.nullif("label_name", F.lit(codes.no_region_label))
    tokens = _tokens("title", "authors", "publisher", "subjects", "description")
    return _classify(add_shelf_names(books, shelves), "id", shelf, tokens)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row comparing test accuracy with a baseline that always predicts the majority training label."""
    label_counts = predictions.groupBy("label").agg(
        F.expr("count_if(split = 'train') AS trained"),
        F.expr("count_if(split = 'test') AS tested"),
        F.expr("count_if(split = 'test' AND predicted = label) AS correct"),
    )
    return label_counts.selectExpr(
        "coalesce(sum(trained), 0) AS train_rows",
        "coalesce(sum(tested), 0) AS test_rows",
        "try_divide(sum(correct), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, (-trained, label)), sum(tested)) AS baseline_accuracy",
    )


def _tokens(title_col: str, *other_cols: str) -> Column:
    """Tokenize the columns into words prefixed with their column name, plus the suffixes of each title word."""

    def tokenize(column: str) -> Column:
        return F.transform(
            text.distinct_words(text.search_form(column)),
            lambda word: F.concat(F.lit(f"{column}:"), word),
        )

    def extract_suffixes(word: Column) -> Column:
        return F.array(
            *(
                F.when(F.length(word) > size, F.right(word, F.lit(size)))
                for size in SUFFIX_LENGTHS
            )
        )

    title_suffixes = F.array_compact(
        F.flatten(
            F.transform(
                text.distinct_words(text.search_form(title_col)), extract_suffixes
            )
        )
    )
    return F.concat(title_suffixes, *map(tokenize, (title_col, *other_cols)))


def _classify(df: DataFrame, key: str, label: Column, tokens: Column) -> DataFrame:
    """Fit naive Bayes on the training split and score all rows.

    The model is a table with one row per token that is applied with a join, so the vocabulary size is not limited.
    """
    # Add an empty token to every row so that explode does not drop rows with no words.
    labelled = df.select(
        key,
        label.alias("label"),
        F.array_union(tokens, F.array(F.lit(""))).alias("tokens"),
    )
    examples = materialize(
        labelled.withColumn("split", assign_split(key, F.isnotnull("label")))
    )
    # Safe to collect: there is only one row per region or shelf.
    label_counts = dict(
        sorted(examples.filter("split = 'train'").groupBy("label").count().collect())
    )
    if not label_counts:
        return examples.selectExpr(
            key,
            "split",
            "label",
            "CAST(NULL AS string) AS predicted",
            "CAST(NULL AS double) AS confidence",
        )

    priors = {
        name: count / sum(label_counts.values()) for name, count in label_counts.items()
    }
    occurrences = examples.selectExpr(key, "split", "label", "explode(tokens) AS token")
    model = _compute_token_weights(occurrences.filter("split = 'train'"), priors)
    score_exprs = (
        f"ln({prior}D) + coalesce(sum(weights[{i}]), 0)"
        for i, prior in enumerate(priors.values())
    )
    return materialize(
        lookup_join(occurrences, model, "token")
        .groupBy(key, "split", "label")
        .agg(F.array(*map(F.expr, score_exprs)).alias("scores"))
        .select(
            key,
            "split",
            "label",
            F.get(
                F.lit(list(priors)),
                F.expr("int(array_position(scores, array_max(scores))) - 1"),
            ).alias("predicted"),
            F.expr(
                "1 / aggregate(scores, 0D, (sum, score) -> sum + exp(score - array_max(scores))) AS confidence"
            ),
        )
    )


def _compute_token_weights(
    occurrences: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute the `weights` that each `token` adds to each label's log-probability, in the order of `priors`.

    Most tokens are uninformative, and their noise would outweigh the few predictive ones. Each token is therefore
    weighted by how much it improves on the priors in leave-one-out prediction over the rows that contain it.
    """
    counts = F.array(*(F.count_if(F.col("label") == name) for name in priors))
    priors_array = f"array({', '.join(f'{prior}D' for prior in priors.values())})"
    leave_one_out_term = f"if(n = 0, 0, n * ln((n - 1 + {SMOOTHING_PSEUDOCOUNT}D * prior) / (total - 1 + {SMOOTHING_PSEUDOCOUNT}D) / prior))"
    log_likelihood_ratio = f"aggregate(zip_with(counts, {priors_array}, (n, prior) -> {leave_one_out_term}), 0D, (sum, each) -> sum + each)"
    log_lift = (
        f"ln(1 + trust * n / prior / ({SMOOTHING_PSEUDOCOUNT}D + (1 - trust) * total))"
    )
    token_counts = occurrences.groupBy("token").agg(
        counts.alias("counts"), F.expr("count(*) AS total")
    )
    token_reliability = evaluate_once(
        token_counts, trust=F.expr(f"1 / (1 + exp(-{log_likelihood_ratio}))")
    )
    return evaluate_once(
        token_reliability,
        weights=F.expr(f"zip_with(counts, {priors_array}, (n, prior) -> {log_lift})"),
    )
