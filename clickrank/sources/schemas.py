"""Declared schemas of the input tables and files."""

SPLITS = ("train", "dev", "test")
UNLABELLED_SPLIT = "test"

# The fields of each split's two TSV files, in file order.
NEWS_FIELDS = (
    "id",
    "category",
    "subcategory",
    "title",
    "abstract",
    "url",
    "title_entities",
    "abstract_entities",
)
BEHAVIOR_FIELDS = ("impression_id", "user_id", "shown_at", "history", "impressions")
FILE_FIELDS = {"news": NEWS_FIELDS, "behaviors": BEHAVIOR_FIELDS}
LIST_FIELDS = ("history", "impressions")


def _build_line_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(
        ["line_no bigint", "split string", *(f"{name} string" for name in fields)]
    )


TABLE_SCHEMAS = {
    "news": _build_line_schema(NEWS_FIELDS),
    "behaviors": _build_line_schema(BEHAVIOR_FIELDS),
    "delivery_lines": _build_line_schema(("file_name", "raw_line")),
    "entity_lines": "line_no bigint, raw_line string",
    "score_requests": (
        "request_id bigint, sent_at timestamp_ntz, candidate_tokens array<bigint>, "
        "history_tokens array<array<bigint>>"
    ),
    "vocabulary": "token string, token_id int",
    "id_dictionaries": "kind string, entry string, idx bigint",
    "model_words": "token string, row_no int",
    "model_weights": (
        "model_name string, model_version int, tensor string, row_no int, vec array<float>"
    ),
    "id_vectors": "owner_id string, kind string, vec array<float>",
    "model_files": "model_name string, model_version int, file_bytes binary",
    "export_candidates": (
        "export_id bigint, model_name string, model_version int, file_bytes binary"
    ),
    "batch_outputs": (
        "run_id string, phase string, epoch int, worker int, batch_no int, logit float, label int"
    ),
    "run_metrics": (
        "log_no bigint, run_id string, metric string, step bigint, metric_value double, "
        "logged_at timestamp_ntz"
    ),
    "trials": (
        "trial_id bigint, study string, trial_no int, run_id string, embed_dim int, heads int, "
        "lr double, batch_size int, exit_code int, started_at timestamp_ntz"
    ),
}
