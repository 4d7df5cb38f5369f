"""Tag columns of map elements: building tag maps, filtering and extracting tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value that, in a tag filter, accepts any value of the key (empty included).
ANY_VALUE = "isNotNull"


def tags_to_map(tags: Column) -> Column:
    """Key/value struct list to a map; null stays null, the last repeated key wins.

    Entries with a null key are left out, for a map can't hold them.
    ``map_from_entries`` rejects repeated keys, so entries that have a later
    twin with the same key are filtered out first.
    """
    named = F.filter(tags, lambda e: e["key"].isNotNull())
    idx = F.transform(named, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"), i.alias("i")))
    last = F.filter(
        idx,
        lambda e: ~F.exists(idx, lambda o: (o["key"] == e["key"]) & (o["i"] > e["i"])),
    )
    entries = F.transform(last, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return F.when(tags.isNull(), F.lit(None)).otherwise(F.map_from_entries(entries))


def filter_tags(tags: Column, tag_filter: dict[str, list[str]]) -> Column:
    """OR over the filter: ``tags[key]`` is one of the listed values, or present
    with any value when the list holds :data:`ANY_VALUE`. Null tags never pass."""
    if not tag_filter:
        raise ValueError("a tag filter needs at least one key")
    cond = None
    for key, values in tag_filter.items():
        value = tags[key]
        if ANY_VALUE in values:
            term = F.map_contains_key(tags, key)
        else:
            term = value.isin(list(values))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))
