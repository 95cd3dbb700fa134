"""Data sources and sinks: schemas, files, the relational database and the live stores."""
