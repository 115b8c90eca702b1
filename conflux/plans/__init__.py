"""Job plans: configuration checks, the job runner and audit rows."""
