"""DuckDB equivalents of the ``ingest`` jobs that can be expressed in SQL."""

from lodgelens.plans.market_sql import BOUNDARY_FEATURES

BOUNDARIES = f"""
SELECT file_name, position, neighbourhood, geometry ->> '$.type' AS geometry_type,
    CASE geometry_type
        WHEN 'Polygon' THEN len(geometry -> '$.coordinates[*][*]')
        WHEN 'MultiPolygon' THEN len(geometry -> '$.coordinates[*][*][*]')
        ELSE 0 END AS n_points,
    geometry
FROM {BOUNDARY_FEATURES}
"""
