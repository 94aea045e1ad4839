SELECT * FROM indexed_documents
