SELECT * FROM backfill_facts
