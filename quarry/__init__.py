"""quarry: DataFrame-in, DataFrame-out analytics jobs on Spark.

Areas:
  * video trends   -- ingest view reports and the catalog, profile them, bucket
                      videos by popularity trend and rank them with ALS;
  * passengers     -- parse a CSV manifest, encode features and tune a
                      cross-validated logistic regression;
  * ratings        -- current user ratings, reproducible splits and ALS;
  * spatial        -- WKT and shapefile ingest, point-in-polygon and distance
                      joins, bounding boxes, all as grid equi-joins.

Every job reads Parquet tables from a folder given by the caller and returns a
lazy DataFrame; nothing is collected to the driver except small model metadata
and global scalars (date bounds, a median).
"""

__all__ = ["session"]
