WITH entries AS ${clean_ledger}
SELECT * FROM ${notice_records}
