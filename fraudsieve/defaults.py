"""Default settings. Stored splits and published figures depend on these exact values."""

# Salts for the three hash-based orderings: validation split, random review and experiment test flag.
SPLIT_SALT = "42fish"
REVIEW_SALT = "42fish5454~"
TEST_SALT = "76yg6acbvbj92piyh"

# Fractions of rows held out from training.
VALIDATE_FRACTION = 0.3
TEST_FRACTION = 0.3

# Monthly review capacity: the team total, and its allocation to the 70% and 30% splits.
TEAM_CAPACITY = 400
TRAIN_CAPACITY = 280
VALIDATE_CAPACITY = 120
# Deliberately low, so that the repeated-split study can distinguish between models.
STUDY_CAPACITY = 36

# Number of random review samples drawn for a resampled baseline.
RESAMPLES = 300
