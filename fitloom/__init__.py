"""Statistics on Spark tables: load, split or resample, fit, report, score and evaluate."""

import sys

from pyspark import cloudpickle

from fitloom.functions.sql_functions import register_sql_functions
from fitloom.functions.user_defined import (
    define_function,
    define_table_function,
    row_by_row,
)
from fitloom.operators.aggregate_clustering import AggregateClustering, ExactQuantile
from fitloom.operators.bagging import coefficient_intervals, fit_linear_bags
from fitloom.operators.codebook import ParallelSeeding
from fitloom.operators.elastic_net import fit_elastic_net, fit_elastic_net_logistic
from fitloom.operators.evaluation import accuracy, error_summary, ranking_quality
from fitloom.operators.formula import Formula
from fitloom.operators.group_functions import (
    GroupFunction,
    RunningFunction,
    apply_group_function,
    define_group_function,
)
from fitloom.operators.guarded_table import GuardedTable
from fitloom.operators.influence import diagnose_linear
from fitloom.operators.joins import join_bucketed, join_stored
from fitloom.operators.key_index import IndexedTable
from fitloom.operators.kmeans import KMeans, nearest_cluster, usable_points
from fitloom.operators.linear import fit_linear, predict, train_linear, with_residuals
from fitloom.operators.logistic import classify, fit_logistic, train_logistic
from fitloom.operators.logistic_groups import GroupedLogistic
from fitloom.operators.maintenance import (
    audit_placement,
    compact,
    placement_skew,
    redistribute,
)
from fitloom.operators.models import store_model, term_report
from fitloom.operators.numbering import number_any, number_stored
from fitloom.operators.order_statistics import profile_clusters
from fitloom.operators.packing import pack, unnest
from fitloom.operators.profiling import profile_tables
from fitloom.operators.resampling import Bags, draw_bags, sample_rows
from fitloom.operators.sequence_tagger import (
    SequenceTagger,
    tag_sentences,
    train_sequence_tagger,
)
from fitloom.operators.sparse import SparseFormula
from fitloom.operators.sparse_models import (
    classify_sparse,
    fit_sparse_elastic_net,
    fit_sparse_logistic,
    fit_sparse_path,
    predict_sparse,
)
from fitloom.operators.splitting import split_at_random, split_by_key, split_exactly
from fitloom.operators.user_aggregates import (
    Aggregate,
    apply_aggregate,
    define_aggregate,
)
from fitloom.session import build_session, new_session
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.geometry import Geometry
from fitloom.solvers.penalised import Penalty
from fitloom.sources.integrity import Constraints, ConstraintViolation
from fitloom.sources.layout import Buckets
from fitloom.sources.tables import read_table
from fitloom.sources.warehouse import Warehouse

__version__ = "0.2.0"
__all__ = [
    "Aggregate",
    "AggregateClustering",
    "Bags",
    "Buckets",
    "ConstraintViolation",
    "Constraints",
    "ExactQuantile",
    "Formula",
    "Geometry",
    "GroupFunction",
    "GroupedLogistic",
    "GuardedTable",
    "IndexedTable",
    "KMeans",
    "Optimiser",
    "ParallelSeeding",
    "Penalty",
    "RunningFunction",
    "SequenceTagger",
    "SparseFormula",
    "Warehouse",
    "accuracy",
    "apply_aggregate",
    "apply_group_function",
    "audit_placement",
    "build_session",
    "classify",
    "classify_sparse",
    "coefficient_intervals",
    "compact",
    "define_aggregate",
    "define_function",
    "define_group_function",
    "define_table_function",
    "diagnose_linear",
    "draw_bags",
    "error_summary",
    "fit_elastic_net",
    "fit_elastic_net_logistic",
    "fit_linear",
    "fit_linear_bags",
    "fit_logistic",
    "fit_sparse_elastic_net",
    "fit_sparse_logistic",
    "fit_sparse_path",
    "join_bucketed",
    "join_stored",
    "nearest_cluster",
    "new_session",
    "number_any",
    "number_stored",
    "pack",
    "placement_skew",
    "predict",
    "predict_sparse",
    "profile_clusters",
    "profile_tables",
    "ranking_quality",
    "read_table",
    "redistribute",
    "register_sql_functions",
    "row_by_row",
    "sample_rows",
    "split_at_random",
    "split_by_key",
    "split_exactly",
    "store_model",
    "tag_sentences",
    "term_report",
    "train_linear",
    "train_logistic",
    "train_sequence_tagger",
    "unnest",
    "usable_points",
    "with_residuals",
]

# Pickle the few executor-side functions by value, so executors need only NumPy and PyArrow
# and do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
