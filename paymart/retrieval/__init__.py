"""Knowledge base retrieval: document chunking, embedding and vector search."""
