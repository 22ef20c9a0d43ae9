-- The same facts as those of a batch load, without fact_id.
SELECT * EXCLUDE (client_sk, etl_processed_dt) FROM ({load_fact_transactions})
