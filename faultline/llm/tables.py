"""Table definitions for a training corpus. All columns are nullable."""

from faultline.sources.tables import Table

DOCUMENTS = Table(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)

# Binary (0 or 1) annotator labels for a subset of the documents.
LABELS = Table("labels", "doc_id long, quality int, toxic int")

EMBEDDINGS = Table("embeddings", "vec_id long, embedding array<float>, label int")

# One row per turn; ``turn`` orders the rows of a conversation.
CONVERSATIONS = Table(
    "conversations", "conv_id long, turn long, role string, text string"
)
