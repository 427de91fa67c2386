-- Where the last adoption export left off.
SELECT arg_max(runtime, id) FROM run_log WHERE job = 'adoption'
