SELECT DISTINCT DomainsID, DomainName, ParentDomainName FROM gold_domains
