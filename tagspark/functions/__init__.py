"""Column expressions: device ids, tag strings, provider views and JSON documents."""

from tagspark.functions.documents import from_json_document, to_json_document
from tagspark.functions.ids import (
    canonical_device_id,
    fold_lookup_key,
    has_device_id_shape,
    normalize_device_id,
)
from tagspark.functions.tags import (
    DEFAULT_PROVIDERS,
    join_tags,
    provider_labels,
    split_tags_keep_empty,
    split_tags_drop_trailing,
    tag_label,
    tag_prefix,
    tags_by_provider,
)

__all__ = [
    "DEFAULT_PROVIDERS",
    "canonical_device_id",
    "fold_lookup_key",
    "from_json_document",
    "has_device_id_shape",
    "join_tags",
    "normalize_device_id",
    "provider_labels",
    "split_tags_drop_trailing",
    "split_tags_keep_empty",
    "tag_label",
    "tag_prefix",
    "tags_by_provider",
    "to_json_document",
]
