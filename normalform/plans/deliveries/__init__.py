"""CSV delivery inspection and job orchestration for all datasets."""
