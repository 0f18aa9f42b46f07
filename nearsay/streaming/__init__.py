"""Long-running streaming jobs. Each resumes from its checkpoint on restart."""
