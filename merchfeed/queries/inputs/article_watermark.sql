-- Where the last article export left off.
SELECT arg_max(runtime, id) FROM run_log WHERE job = 'articles'
