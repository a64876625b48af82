"""Process text tagged with numeric sender ids, in lines of the form ``SENDER // BODY``."""
