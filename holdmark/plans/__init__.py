"""Composite jobs: the fluctuation report, its date series and the file-to-file job."""
