WITH legacy AS (SELECT *, CAST(NULL AS TIMESTAMP) AS _ETL_EXTRACT_DT FROM ({include:legacy_conformed_rows}))
{staged:legacy}
