"""Reading the job's inputs and writing the published table."""
