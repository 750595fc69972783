"""Default job parameters."""

# Valid rating range (inclusive).
MIN_RATING_VALUE = 1.0
MAX_RATING_VALUE = 5.0

# Users and items with fewer ratings than this are too sparse to train on.
MIN_RATINGS = 5

# Train/test split fractions and random seed.
TEST_FRACTION = 0.2
TRAIN_FRACTION = 1 - TEST_FRACTION
SEED = 42

# Default hyperparameter grid and number of alternating least squares (ALS) iterations.
RANKS = (10, 50)
REG_PARAMS = (0.05, 0.1)
ITERATIONS = 10

# Number of recommendations per user, and number of users sampled for manual inspection.
NUM_RECOMMENDATIONS = 10
SAMPLE_USERS = 10
