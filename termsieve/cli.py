"""Term analytics and text classification for labelled reviews."""

import argparse
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from termsieve.functions.splits import SplitRule
from termsieve.functions.text import Tokenizer
from termsieve.jobs.classification import (
    TEXT_SPLIT_RULE,
    write_fast_svm_report,
    write_selected_terms,
    write_tuned_svm_report,
)
from termsieve.jobs.exports import (
    audit_lines,
    inspect_export,
    load_export,
    read_labelled_reviews,
)
from termsieve.jobs.scoring import (
    PROFILES,
    score_lines,
    train_and_save,
    train_portable_model,
)
from termsieve.jobs.term_report import write_term_report
from termsieve.models.mllib import fit_stock_svm
from termsieve.models.svm import SvmSetting, fit_svm
from termsieve.models.tuning import MAX_ITERS, REG_PARAMS
from termsieve.operators.lines import profile_paths
from termsieve.operators.ranking import TOP_TERMS
from termsieve.operators.selection import BUDGET, BUDGETS
from termsieve.operators.vocabulary import VocabularyLimits
from termsieve.queries import all_queries
from termsieve.session import get_session
from termsieve.sources.exports import read_lines, read_numbered_lines
from termsieve.sources.stopwords import read_stopwords
from termsieve.sources.tables import repartition_if_needed

_TRAINERS = {"shared": fit_svm, "mllib": fit_stock_svm}

_PATH_HELP = {
    "input": "a JSON Lines file, or a folder or glob of them",
    "reviews": "a Parquet table with doc_id, category and review_text",
    "stopwords": "a text file with one stop word per line",
    "report": "the text file to write the report to",
    "terms": "the text file to write the selected terms to",
    "model": "the folder of the saved model",
    "output": "the folder to write the table to",
    "tables": "the folder of Parquet tables",
}


def _print_table(table: DataFrame) -> None:
    """Print every row, separated by tabs. Partitions are fetched one at a time."""
    print(*table.columns, sep="\t")
    for row in table.toLocalIterator():
        print(*row, sep="\t")
    print()


def _vocabulary_limits_from_args(args: argparse.Namespace) -> VocabularyLimits:
    return VocabularyLimits(args.vocabulary_size, args.min_docs)


def _svm_params_from_args(args: argparse.Namespace) -> SvmSetting:
    return SvmSetting(args.reg_param, args.standardization, args.max_iter)


def _rule(args: argparse.Namespace, key: str = TEXT_SPLIT_RULE.key) -> SplitRule:
    return SplitRule(
        key,
        args.train_share,
        args.validation_share,
        getattr(args, "folds", SplitRule.n_folds),
        args.seed,
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show an export's fields, first records and size."""
    result = inspect_export(spark, args.input)
    _print_table(result.fields.orderBy("field_name"))
    if args.nested:
        _print_table(
            profile_paths(
                repartition_if_needed(read_lines(spark, args.input).select("line"))
            ).orderBy("path")
        )
    _print_table(result.preview)
    print(f"Records: {result.total_records}")


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count an export's lines by their flaws, and quarantine the flawed ones."""
    _print_table(audit_lines(read_numbered_lines(spark, args.input), args.output))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export's labelled texts into a table."""
    print(f"Reviews: {load_export(spark, args.input, args.output).count()}")


def term_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each category's most distinctive terms and their dictionary."""
    print(
        write_term_report(
            spark, args.input, args.stopwords, args.report, args.top, args.strict
        ).describe()
    )


def select_terms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the terms that chi-square selects from the training split's TF-IDF features."""
    terms = write_selected_terms(
        spark,
        args.input,
        args.stopwords,
        args.terms,
        args.budget,
        _vocabulary_limits_from_args(args),
        _rule(args),
    )
    print(f"Selected terms: {terms.count()}")


def fast_svm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and test one SVM with fixed parameters."""
    options = (
        _svm_params_from_args(args),
        args.budget,
        _vocabulary_limits_from_args(args),
        _rule(args),
    )
    _print_table(
        write_fast_svm_report(
            spark, args.input, args.report, *options, fit=_TRAINERS[args.trainer]
        )
    )


def tuned_svm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate a grid of SVM settings for each feature budget, and test the best."""
    paths = args.input, args.stopwords, args.terms, args.report
    axes = (
        args.reg_params,
        [answer == "yes" for answer in args.standardizations],
        args.max_iters,
    )
    grid = list(dict.fromkeys(SvmSetting(*values) for values in product(*axes)))
    options = grid, args.budgets, _vocabulary_limits_from_args(args), _rule(args)
    _print_table(
        write_tuned_svm_report(
            spark, *paths, *options, scores_path=args.scores, model_path=args.model
        )
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train an SVM on a whole export and save it."""
    tokenizer = Tokenizer.tuned(read_stopwords(spark, args.stopwords))
    reviews = read_labelled_reviews(spark, args.input)
    model = train_and_save(
        reviews,
        tokenizer,
        args.model,
        _svm_params_from_args(args),
        args.budget,
        _vocabulary_limits_from_args(args),
    )
    print(f"Categories: {len(model.categories)}\nFeatures: {len(model.features.terms)}")


def portable_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train an SVM on the training split of stored reviews, and save it as a standard Spark model."""
    model = train_portable_model(
        spark,
        args.profile,
        args.reviews,
        args.stopwords,
        args.model,
        _rule(args, "doc_id"),
    )
    print(f"Categories: {len(model.categories)}\nFeatures: {len(model.features.terms)}")


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label an export with a saved model."""
    print(
        f"Predictions: {score_lines(read_numbered_lines(spark, args.input), args.model, args.output).count()}"
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, paths: str, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.set_defaults(run=run)
        for path in paths.split():
            command.add_argument(path, help=_PATH_HELP[path])
        return command

    limits, budget, setting, split = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    split.add_argument(
        "--seed",
        type=int,
        default=SplitRule.seed,
        help="decides the splits and the folds",
    )
    split.add_argument("--train-share", type=float, default=SplitRule.train_share)
    split.add_argument(
        "--validation-share", type=float, default=SplitRule.validation_share
    )
    limits.add_argument(
        "--vocabulary-size",
        type=int,
        default=VocabularyLimits.size,
        help="most terms to test",
    )
    limits.add_argument(
        "--min-docs",
        type=int,
        default=VocabularyLimits.min_docs,
        help="fewest reviews per term",
    )
    budget.add_argument(
        "--budget", type=int, default=BUDGET, help="how many features to select"
    )
    setting.add_argument(
        "--reg-param", type=float, default=SvmSetting.reg_param, help="the L2 penalty"
    )
    setting.add_argument(
        "--max-iter", type=int, default=SvmSetting.max_iter, help="most training passes"
    )
    setting.add_argument(
        "--standardization", action=argparse.BooleanOptionalAction, default=True
    )

    add(check, "input").add_argument(
        "--nested", action="store_true", help="also infer nested fields"
    )
    add(audit, "input output")
    add(load, "input output")
    command = add(term_report, "input stopwords report")
    command.add_argument(
        "--top", type=int, default=TOP_TERMS, help="terms per category"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on flawed lines instead of skipping them",
    )
    add(select_terms, "input stopwords terms", limits, budget, split)
    command = add(fast_svm, "input report", limits, budget, setting, split)
    command.add_argument(
        "--trainer",
        choices=_TRAINERS,
        default="shared",
        help="mllib trains class by class",
    )
    command = add(tuned_svm, "input stopwords terms report", limits, split)
    command.add_argument(
        "--budgets",
        type=int,
        nargs="+",
        default=BUDGETS,
        help="the main budget, then others",
    )
    command.add_argument(
        "--scores",
        help="a folder for finished scores, from which a stopped search resumes",
    )
    command.add_argument(
        "--model",
        help="save each winner in this folder, in a subfolder named after its budget",
    )
    command.add_argument("--folds", type=int, default=SplitRule.n_folds)
    command.add_argument(
        "--reg-params",
        type=float,
        nargs="+",
        default=REG_PARAMS,
        help="the L2 penalties to try",
    )
    command.add_argument(
        "--standardizations", choices=("yes", "no"), nargs="+", default=("yes", "no")
    )
    command.add_argument(
        "--max-iters",
        type=int,
        nargs="+",
        default=MAX_ITERS,
        help="the numbers of passes to try",
    )
    add(portable_model, "reviews stopwords model", split).add_argument(
        "--profile", choices=PROFILES, default="tuned"
    )
    add(train, "input stopwords model", limits, budget, setting)
    add(score, "input model output")
    command = add(query, "tables")
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--rows", type=int, default=100, help="how many rows to show")
    command.add_argument(
        "--parquet", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(get_session(), args)
