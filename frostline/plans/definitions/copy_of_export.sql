-- A Parquet export, queried by its path, with every row and column unchanged.
SELECT * FROM parquet.{path}
