${stage_delta} UNION ALL ${backfill_choice} UNION ALL ${stage_initial} UNION ALL ${stage_generics}
