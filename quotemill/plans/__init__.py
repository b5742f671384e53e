"""End-to-end batch jobs for a scheduler to run. Each is safe to rerun if interrupted at any step."""
