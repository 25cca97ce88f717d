"""DataFrame operators composed by the jobs in ``notecoder.plans``."""
