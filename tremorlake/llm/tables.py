"""Input table definitions for a text corpus."""

from tremorlake.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
# Human-annotated labels (0 or 1) for a subset of the documents.
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
# Evaluation items that must be excluded from the training data.
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)
