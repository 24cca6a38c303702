"""Standard table definitions for a training corpus."""

from quipuflow.sources.tables import Table

CORPUS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", ("doc_id",))
BENCHMARK = Table(
    "benchmark", "item_id bigint, text string, answer string", ("item_id",)
)
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)
