"""Command-line entry points, for spark-submit.

    PYTHONPATH=. spark-submit sparkfit/cli.py tuned logistic_regression TRAIN TEST MODEL_PATH OUT_DIR
    PYTHONPATH=. spark-submit sparkfit/cli.py kernel TRAIN TEST OUT_DIR
    PYTHONPATH=. spark-submit sparkfit/cli.py tuned-kernel TRAIN TEST SETTINGS OUT_DIR

``tuned`` runs the cross-validated search of one classifier (logistic_regression, linear_svc or
random_forest) on the train table, saves the refitted winner to MODEL_PATH and writes the test
ROC and PR areas under OUT_DIR/metrics. ``kernel`` fits the default RBF kernel SVM on the
training Parquet table, stores it under OUT_DIR/model and writes residual metrics of the first
10,000 test rows under OUT_DIR/metrics. ``tuned-kernel`` chooses among the kernel SVM settings of
a Parquet table by cross-validation and saves the refitted winner under OUT_DIR/model and its test
metrics under OUT_DIR/metrics. Output folders must not exist yet.
"""

from __future__ import annotations

import argparse

from sparkfit.plans.classifiers import CLASSIFIERS
from sparkfit.plans.kernels import tuned_kernel_workflow
from sparkfit.plans.tuning import tuned_workflow
from sparkfit.plans.workflows import kernel_svm_rbf_workflow_paths
from sparkfit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkfit")
    sub = parser.add_subparsers(dest="command", required=True)
    tuned = sub.add_parser("tuned", help="cross-validated grid search, refit, save and report")
    tuned.add_argument("model", choices=sorted(CLASSIFIERS))
    tuned.add_argument("train")
    tuned.add_argument("test")
    tuned.add_argument("model_path")
    tuned.add_argument("out_dir")
    tuned.add_argument("--parallelism", type=int, default=16)
    kernel = sub.add_parser("kernel", help="default RBF kernel SVM: fit, store, score a prefix, report")
    kernel.add_argument("train")
    kernel.add_argument("test")
    kernel.add_argument("out_dir")
    tuned_kernel = sub.add_parser("tuned-kernel", help="cross-validated choice of a kernel SVM setting, refit, save and report")
    tuned_kernel.add_argument("train")
    tuned_kernel.add_argument("test")
    tuned_kernel.add_argument("settings")
    tuned_kernel.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = build_session("sparkfit")
    if args.command == "tuned":
        report = tuned_workflow(spark, args.model, args.train, args.test, args.model_path, args.out_dir,
                                args.parallelism)
    elif args.command == "tuned-kernel":
        report = tuned_kernel_workflow(spark, args.train, args.test, args.settings, args.out_dir)
    else:
        report = kernel_svm_rbf_workflow_paths(spark, args.train, args.test, args.out_dir)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
