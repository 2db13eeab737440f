"""End-to-end jobs that read input lines or tables and write to an output directory. Reruns overwrite the outputs."""
