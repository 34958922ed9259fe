"""Column names of the crime and kernel tables, and the feature orders the models use."""

LABEL = "Crime"

# The ten crime features, in the order models and vectors use them.
CRIME_FEATURES = [
    "hour", "dow", "month", "ridership", "exits", "temp_f",
    "precip_in", "officers", "prior_30d", "is_holiday",
]
CRIME_ID = "obs_id"

# The eight kernel-model features, in the order vectors use them.
KERNEL_FEATURES = [
    "ridership_z", "exits_z", "temp_z", "precip_z",
    "officers_z", "prior_z", "hour_sin", "hour_cos",
]
KERNEL_ID = "row_id"

# Stored model names in scored_rows and the decision point of each raw score.
MARGIN_MODELS = ["logistic_regression", "linear_svc"]
DECISION_POINTS = {"logistic_regression": 0.0, "linear_svc": 0.0, "random_forest": 0.5}

# Kernel names a stored model may use; matching is exact (case and spaces count).
KNOWN_KERNELS = ["linear", "RBF", "polynomial"]

NUM_FOLDS = 5
