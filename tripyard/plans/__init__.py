"""The reports and jobs. Each module holds DataFrame transforms, the job
functions that read stored tables and call them, and, where a report can
be stated in plain SQL, a reference SQL text used to test it."""
