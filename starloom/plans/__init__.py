"""Multi-step warehouse workflows: rebuild, resume, reset and audited loads."""
