"""tagspark: device-profile tables and document-table operations as Spark DataFrame functions.

Every function here is a ``Column -> Column`` or ``DataFrame -> DataFrame`` transformation
that Spark plans and runs; nothing collects rows to the driver. Sub-packages:

- ``functions``: column expressions (device ids, tag strings, provider views, JSON documents);
- ``operators``: table-level jobs (profile tag changes, lookups, queries, update actions,
  keyed mutations, tag-record merging, campaigns, audience analytics);
- ``sources``: readers, writers and the state folder that jobs write new table states to;
- ``streaming``: Structured Streaming versions of the file-driven jobs;
- ``plans``: ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
