"""Table schemas, readers, the validated loader and storage layouts."""
