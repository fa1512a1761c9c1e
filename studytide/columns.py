"""Column names and code lists shared by all jobs."""

TENANT = "cliente"
FEED_TENANT = "client"  # name of the tenant column in the comment feed
LEVEL = "nivel_agregacao"
GRAIN = "tipo_agregacao_data"
CATEGORY = "categoria_engajamento"
RATE = "performance_rate"
WEIGHT = "weight"  # number of input rows that an aggregated row represents

# The hierarchy from the top down: level codes, node kinds and their tables.
LEVELS = ("ENV", "CRS", "SPA", "SUB", "LEC")
NODE_KINDS = ("environment", "course", "space", "subject", "lecture")
NODE_TABLES = tuple(f"{kind}s" for kind in NODE_KINDS)

CONTEXT_IDS = tuple(f"{kind}_id" for kind in NODE_KINDS)
CONTEXT_NAMES = tuple(f"{kind}_name" for kind in NODE_KINDS)
CONTEXT = tuple(column for pair in zip(CONTEXT_IDS, CONTEXT_NAMES) for column in pair)

COUNTERS = (
    "posts_amount",
    "post_replies_amount",
    "help_requests_amount",
    "help_request_replies_amount",
)
METRICS = (
    *COUNTERS,
    "assigned_exercises",
    "submitted_exercises",
)  # input features for the cube models
FEATURES = (*COUNTERS, RATE)  # input features for the studies

# Roles that identify staff; any other non-null role is treated as a learner.
STAFF_ROLES = ("teacher", "tutor", "environment_admin")

# Fallback label for rows in an unlabelled cluster.
UNDEFINED_CATEGORY = "Não Definido"
