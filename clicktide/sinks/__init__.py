"""Writers for archives, relational tables and changelogs. Each can be retried after a failure."""
